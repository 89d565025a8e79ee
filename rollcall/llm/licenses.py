"""License and copyright notices in texts, by ordered signature rules.

A rule has a label, a priority, a keyword and a pattern.  Texts without any
keyword are passed over at once; in the others, a rule's pattern runs only
where its keyword occurs.  Keywords and patterns see the text as lower-case
words with one blank after each, so line breaks and punctuation don't matter.
A detection that lies within another of higher priority, or within a longer one
of equal priority, is dropped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollcall.llm.fingerprints import let

# Phrases that always count, with their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# label | priority | keyword | pattern over words; {v} stands for an optional "version" or "v" before a number.
RULES = """
agpl-3.0 | 9 | affero | (gnu )?affero general public license {v}3( 0)?( or later| only)?
agpl | 8 | affero | (gnu )?affero general public license
agpl-3.0 | 8 | agpl | agpl {v}3( 0)?( or later| only)?
lgpl-2.1 | 9 | lesser general | (gnu )?lesser general public license {v}2 1( or later| only)?
lgpl-3.0 | 9 | lesser general | (gnu )?lesser general public license {v}3( 0)?( or later| only)?
lgpl-2.0 | 9 | library general | (gnu )?library general public license {v}2( 0)?( or later| only)?
lgpl | 8 | lesser general | (gnu )?lesser general public license
lgpl | 8 | library general | (gnu )?library general public license
lgpl-2.1 | 8 | lgpl | lgpl {v}2 1( or later| only)?
lgpl-3.0 | 8 | lgpl | lgpl {v}3( 0)?( or later| only)?
gpl-1.0 | 7 | general public | (gnu )?general public license {v}1( 0)?( or later| only)?
gpl-2.0 | 7 | general public | (gnu )?general public license {v}2( 0)?( or later| only)?
gpl-3.0 | 7 | general public | (gnu )?general public license {v}3( 0)?( or later| only)?
gpl-2.0 | 7 | general public | {v}2 of the (gnu )?general public license
gpl-3.0 | 7 | general public | {v}3 of the (gnu )?general public license
gpl | 6 | general public | (gnu )?general public license
gpl-2.0 | 7 | gpl | (gnu )?gpl {v}2( 0)?( or later| only)?
gpl-3.0 | 7 | gpl | (gnu )?gpl {v}3( 0)?( or later| only)?
gpl | 6 | gnu gpl | gnu gpl
gfdl | 8 | free documentation | (gnu )?free documentation license( {v}1( [123])?)?
apache-2.0 | 8 | apache | (licensed under the )?apache (software )?license {v}2( 0)?
apache-1.1 | 8 | apache | apache (software )?license {v}1 1
apache-1.0 | 8 | apache | apache (software )?license {v}1 0
apache | 6 | apache license | apache license
apache-2.0 | 7 | apache org licenses | apache org licenses license 2 0
mit | 8 | permission is hereby | permission is hereby granted free of charge to any person obtaining a copy of this software
mit | 6 | mit license | (the )?mit license
mit | 6 | mit licence | (the )?mit licence
mit | 5 | mit licensed | mit licensed
mit-0 | 8 | mit no attribution | mit no attribution( license)?
x11 | 7 | x11 license | x11 license
isc | 8 | permission to use | permission to use copy modify and or distribute this software for any purpose with or without fee
isc | 6 | isc license | isc license
bsd | 5 | bsd license | (the )?bsd license
bsd-2-clause | 7 | simplified bsd | simplified bsd license
bsd-3-clause | 7 | new bsd | (the )?new bsd license
bsd-3-clause | 7 | modified bsd | modified bsd license
bsd-2-clause | 7 | bsd 2 clause | bsd 2 clause( license)?
bsd-3-clause | 7 | bsd 3 clause | bsd 3 clause( license)?
bsd-4-clause | 7 | bsd 4 clause | bsd 4 clause( license)?
0bsd | 7 | zero clause bsd | (bsd )?zero clause bsd( license)?
bsd | 4 | redistribution and use | redistribution and use in source and binary forms with or without modification are permitted
bsd-3-clause | 6 | neither the name | neither the name of [a-z0-9 ]{1,80}nor the names of its contributors may be used to endorse
bsd-4-clause | 6 | all advertising materials | all advertising materials mentioning features or use of this software
mpl-1.0 | 8 | mozilla public | mozilla public license {v}1 0
mpl-1.1 | 8 | mozilla public | mozilla public license {v}1 1
mpl-2.0 | 8 | mozilla public | mozilla public license {v}2( 0)?
mpl | 6 | mozilla public | mozilla public license
epl-1.0 | 8 | eclipse public | eclipse public license {v}1( 0)?
epl-2.0 | 8 | eclipse public | eclipse public license {v}2( 0)?
epl | 6 | eclipse public | eclipse public license
edl | 7 | eclipse distribution | eclipse distribution license( {v}1 0)?
cddl-1.0 | 8 | common development | common development and distribution license {v}1 0
cddl-1.1 | 8 | common development | common development and distribution license {v}1 1
cddl | 6 | common development | common development and distribution license
cpl-1.0 | 7 | common public license | common public license( {v}1 0)?
ipl-1.0 | 7 | ibm public | ibm public license( {v}1 0)?
eupl-1.1 | 8 | european union public | european union public licen[cs]e {v}1 1
eupl-1.2 | 8 | european union public | european union public licen[cs]e {v}1 2
eupl | 6 | european union public | european union public licen[cs]e
ms-pl | 7 | microsoft public | microsoft public license
ms-rl | 7 | microsoft reciprocal | microsoft reciprocal license
osl-3.0 | 7 | open software license | open software license( {v}3 0)?
afl-3.0 | 7 | academic free | academic free license( {v}3 0)?
artistic-1.0 | 8 | artistic license | (perl )?artistic license {v}1( 0)?
artistic-2.0 | 8 | artistic license | artistic license {v}2( 0)?
artistic | 6 | artistic license | artistic license
zlib | 7 | zlib | zlib( libpng)? license
libpng | 7 | libpng license | libpng license
bsl-1.0 | 7 | boost software | boost software license( {v}1 0)?
busl-1.1 | 7 | business source | business source license( {v}1 1)?
sspl-1.0 | 7 | server side public | server side public license( {v}1)?
elastic-2.0 | 7 | elastic license | elastic license( {v}2( 0)?)?
psf-2.0 | 7 | python software foundation | python software foundation license( {v}2)?
php-3.01 | 7 | php license | php license( {v}3 01)?
ruby | 6 | ruby license | ruby license
openssl | 7 | openssl license | openssl license
postgresql | 7 | postgresql | postgresql licen[cs]e
curl | 7 | curl license | curl license
ncsa | 7 | ncsa | (university of illinois )?ncsa open source license
w3c | 7 | w3c software | w3c software( notice and)? license
ofl-1.1 | 7 | open font license | (sil )?open font license( {v}1 1)?
unicode | 7 | unicode license | unicode license( agreement)?
cecill | 7 | cecill | (licence )?cecill( (license|licence))?( {v}2( [01])?)?
wtfpl | 7 | public license wtfpl | public license wtfpl
unlicense | 7 | unlicense | (the )?unlicense
unlicense | 8 | free and unencumbered | this is free and unencumbered software released into the public domain
beerware | 7 | beer ware license | (the )?beer ware license
json | 7 | shall be used for good | software shall be used for good not evil
odbl-1.0 | 7 | open database license | open database license( {v}1 0)?
odc-by-1.0 | 7 | open data commons | open data commons attribution license( {v}1 0)?
pddl-1.0 | 7 | public domain dedication | public domain dedication and license( {v}1 0)?
etalab-2.0 | 7 | licence ouverte | licence ouverte( v?2 0)?
dl-de-by-2.0 | 7 | datenlizenz deutschland | datenlizenz deutschland namensnennung( v?2 0)?
ogl-3.0 | 7 | open government | open government licen[cs]e( {v}3( 0)?)?
cc0-1.0 | 9 | cc0 | cc0( 1 0)?( universal)?
cc-by | 5 | creative commons attribution | creative commons attribution( licen[cs]e)?
cc-by-sa | 7 | attribution share | (creative commons )?attribution share ?alike( licen[cs]e)?
cc-by-sa | 7 | attribution sharealike | (creative commons )?attribution sharealike( licen[cs]e)?
cc-by-nc | 7 | attribution noncommercial | (creative commons )?attribution noncommercial( licen[cs]e)?
cc-by-nd | 7 | attribution noderiv | (creative commons )?attribution noderiv(s|atives)( licen[cs]e)?
apsl-2.0 | 7 | apple public source | apple public source license( {v}2 0)?
apl-1.0 | 7 | adaptive public | adaptive public license( {v}1 0)?
bittorrent-1.1 | 7 | bittorrent open | bittorrent open source license( {v}1 1)?
blueoak-1.0.0 | 7 | blue oak model | blue oak model license( {v}1 0 0)?
cal-1.0 | 7 | cryptographic autonomy | cryptographic autonomy license( {v}1 0)?
catosl-1.1 | 7 | computer associates trusted | computer associates trusted open source license( {v}1 1)?
cdla-permissive | 7 | community data license | community data license agreement permissive( {v}[12] 0)?
cdla-sharing | 7 | community data license | community data license agreement sharing( {v}1 0)?
cern-ohl | 7 | cern open hardware | cern open hardware licen[cs]e( {v}[12]( 2)?)?
clartistic | 7 | clarified artistic | clarified artistic license
condor-1.1 | 7 | condor public | condor public license( {v}1 1)?
cpal-1.0 | 7 | common public attribution | common public attribution license( {v}1 0)?
cpol-1.02 | 7 | code project open | code project open license( {v}1 02)?
ecl-2.0 | 7 | educational community | educational community license( {v}[12] 0)?
efl-2.0 | 7 | eiffel forum | eiffel forum license( {v}2)?
entessa | 7 | entessa public | entessa public license
epics | 7 | epics open | epics open license
eudatagrid | 7 | eu datagrid | eu datagrid software license
fair | 6 | fair license | fair license
frameworx-1.0 | 7 | frameworx open | frameworx open license( {v}1 0)?
ftl | 7 | freetype | freetype (project )?license
hippocratic | 7 | hippocratic license | hippocratic license( {v}[123] [01])?
hpnd | 7 | historical permission | historical permission notice and disclaimer
icu | 7 | icu license | icu license
imagemagick | 7 | imagemagick license | imagemagick license
intel | 7 | intel open source | intel open source license
ipa | 7 | ipa font | ipa font license( agreement)?( {v}1 0)?
free-art-1.3 | 7 | free art license | free art license( {v}1 3)?
free-art-1.3 | 7 | licence art libre | licence art libre( 1 3)?
lppl | 7 | latex project public | latex project public license( {v}1 3[abc])?
liliq | 7 | licence libre du | licence libre du qu.bec
lpl-1.02 | 7 | lucent public | lucent public license( {v}1 02)?
miros | 7 | miros licen | miros licen[cs]e
motosoto | 7 | motosoto open | motosoto open source license
mulan-psl | 7 | mulan permissive | mulan permissive software license( {v}[12])?
multics | 7 | multics license | multics license
nasa-1.3 | 7 | nasa open source | nasa open source agreement( {v}1 3)?
naumen | 7 | naumen public | naumen public license
npl | 7 | netscape public | netscape public license( {v}1 [01])?
nokia | 7 | nokia open source | nokia open source license
nposl-3.0 | 7 | non profit open | non profit open software license( {v}3 0)?
oclc-2.0 | 7 | oclc research | oclc research public license( {v}2 0)?
ogtsl | 7 | open group test | open group test suite license
oldap | 7 | openldap public | openldap public license( {v}2 [78])?
open-publication | 7 | open publication | open publication license( {v}1 0)?
oset-pl-2.1 | 7 | oset public | oset public license( {v}2 1)?
parity | 7 | parity public | parity public license( {v}[67] 0 0)?
polyform-noncommercial | 7 | polyform noncommercial | polyform noncommercial license( 1 0 0)?
polyform-small-business | 7 | polyform small | polyform small business license( 1 0 0)?
cnri-python | 7 | cnri | cnri (open source )?python license
qpl-1.0 | 7 | q public | q public license( {v}1 0)?
rpl | 7 | reciprocal public | reciprocal public license( {v}1 [15])?
rpsl-1.0 | 7 | realnetworks public | realnetworks public source license( {v}1 0)?
rscpl | 7 | ricoh source | ricoh source code public license
simpl-2.0 | 7 | simple public | simple public license( {v}2 0)?
sissl | 7 | sun industry | sun industry standards source license
sleepycat | 7 | sleepycat license | sleepycat license
spl-1.0 | 7 | sun public | sun public license( {v}1 0)?
tcl | 7 | tcl tk license | tcl tk license
upl-1.0 | 7 | universal permissive | universal permissive license( {v}1 0)?
vim | 7 | vim license | vim license
vsl-1.0 | 7 | vovida software | vovida software license( {v}1 0)?
watcom-1.0 | 7 | sybase open watcom | sybase open watcom public license( {v}1 0)?
xfree86 | 7 | xfree86 license | xfree86 license( {v}1 1)?
zpl | 7 | zope public | zope public license( {v}2 [01])?
commons-clause | 7 | commons clause | commons clause( license condition)?
fsl | 7 | functional source | functional source license
confluent | 7 | confluent community | confluent community license
timescale | 7 | timescale license | timescale license
openrail | 7 | openrail | openrail( m| s)?( license)?
rail | 7 | responsible ai license | responsible ai license
llama | 7 | llama | llama [234]( [123])? community license
ogl-canada | 8 | open government licence canada | open government licence canada
dl-de-zero-2.0 | 7 | datenlizenz deutschland | datenlizenz deutschland (– )?zero( v?2 0)?
gfdl | 6 | no invariant sections | with no invariant sections
classpath-exception | 6 | classpath exception | (gnu )?classpath exception
gcc-exception | 7 | gcc runtime library | gcc runtime library exception( {v}3 1)?
llvm-exception | 7 | llvm exception | llvm exception
gnu-notice | 4 | redistribute it | you can redistribute it and or modify it under the terms of
gnu-notice | 2 | in the hope that | distributed in the hope that it will be useful but without any warranty
mit | 5 | the above copyright notice | the above copyright notice and this permission notice shall be included in all copies
apache | 5 | you may not use this | you may not use this file except in compliance with the license
crown-copyright | 5 | crown copyright | crown copyright
copyright | 4 | urheberrechtlich | urheberrechtlich gesch.tzt
copyright | 4 | derechos de autor | protegido por derechos de autor
copyright | 4 | droit d auteur | prot.g. par le droit d auteur
with-permission | 3 | with permission | (used|reproduced|reprinted) with permission
personal-use | 4 | personal use only | for personal use only
non-commercial | 4 | non commercial use | for non commercial use only
non-commercial | 4 | noncommercial use | for noncommercial use only
no-redistribution | 4 | not for redistribution | not for redistribution
licensed | 1 | licensed under | dual licensed under( the)?
licensed | 1 | under the terms of | distributed under the terms of( the)?
creative-commons | 3 | creative commons | creative commons( licen[cs]e)?
public-domain | 5 | public domain | (released into|dedicated to|placed in|in) the public domain
public-domain | 5 | gemeinfrei | gemeinfrei
public-domain | 5 | dominio | dominio p.blico
copyleft | 3 | copyleft | copyleft
copyright | 4 | copyright | copyright( c)?( (19|20)[0-9]{2})+
copyright | 3 | copyright | copyright (by|holder|holders|notice|owner)
reserved | 5 | rights reserved | (all|some|no) rights reserved
reserved | 5 | rechte vorbehalten | alle rechte vorbehalten
reserved | 5 | droits | tous droits r.serv.s
reserved | 5 | derechos | todos los derechos reservados
proprietary | 5 | proprietary | proprietary and confidential
proprietary | 5 | confidential | confidential and proprietary
proprietary | 5 | unauthorized | unauthorized (copying|reproduction|distribution|use) of this (file|software|work|document)
proprietary | 4 | proprietary | proprietary (license|software)
no-derivatives | 4 | without permission | may not be (copied|reproduced|redistributed|published)( [a-z]+){0,6} without permission
no-derivatives | 4 | without written | may not be (copied|reproduced|redistributed|published)( [a-z]+){0,6} without written
warranty-disclaimer | 2 | without warrant | without warrant(y|ies) of any kind
warranty-disclaimer | 2 | as is without | provided as is without
spdx | 2 | spdx license | spdx license identifier
licensed | 1 | licensed under | licensed under( the)?
licensed | 1 | lizenziert unter | lizenziert unter( der)?
licensed | 1 | bajo licencia | bajo licencia
licensed | 1 | sous licence | sous licence
"""
# Creative Commons terms, each with or without a version.
CC_TERMS = ("by", "by-sa", "by-nc", "by-nd", "by-nc-sa", "by-nc-nd")
CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")

# Characters between words, and the capitals that are taken as small letters.
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def signatures() -> list[tuple[str, int, str, str]]:
    """(label, priority, keyword, pattern) of every rule, those of Creative Commons terms included."""
    rules = []
    for line in RULES.strip().splitlines():
        label, priority, keyword, pattern = (x.strip() for x in line.split(" | "))
        rules.append((label, int(priority), keyword, pattern.replace("{v}", "(version |v ?)?")))
    for term in CC_TERMS:
        words = term.replace("-", " ")
        rules.append((f"cc-{term}", 6 + term.count("-"), f"cc {words}", f"cc {words}"))
        rules += [(f"cc-{term}-{v}", 7 + term.count("-"), f"cc {words} {v.replace('.', ' ')}",
                   f"cc {words} {v.replace('.', ' ')}") for v in CC_VERSIONS]
    return rules


def gate(keywords: list[str]) -> str:
    """A pattern that finds a word at which any of the keywords begins."""
    shortest = [k for k in set(keywords) if not any(k != other and k.startswith(other) for other in keywords)]
    return f"(?<![^ ])(?:{'|'.join(sorted(shortest))})"


def _blanks(text: Column) -> Column:
    return F.char_length(text) - F.char_length(F.replace(text, F.lit(" "), F.lit("")))


def _detections(words: Column, rules: list[tuple[str, int, str, str]]) -> Column:
    """array<struct<first, last, priority, rule, label>>: every place where a rule's pattern matches.

    ``last`` and ``priority`` are negative, so that sorting puts wider and stronger ones first.
    """
    table = F.array(*[F.struct(F.lit(k).alias("k"), F.lit(f"(?<![^ ])({pattern})(?= )").alias("pattern"),
                            F.lit(keyword).alias("keyword"), F.lit(-priority).alias("priority"),
                            F.lit(label).alias("label"))
                   for k, (label, priority, keyword, pattern) in enumerate(rules)])

    def places(rule: Column) -> Column:
        # A match is put between two marks; the blanks before each mark count the words before it.
        parts = F.split(F.regexp_replace(words, rule["pattern"], F.lit("\x01$0\x02")), "\x01")
        none = F.array().cast("array<struct<first: int, last: int>>")
        return F.aggregate(
            parts, F.struct(F.lit(-1).alias("at"), none.alias("found")),
            lambda s, part: F.struct(
                (F.greatest(s["at"], F.lit(0)) + _blanks(part)).alias("at"),
                F.when(s["at"] < 0, s["found"]).otherwise(F.array_append(s["found"], F.struct(
                    s["at"].alias("first"),
                    (-s["at"] - _blanks(F.substring_index(part, "\x02", 1))).alias("last")))).alias("found")),
            lambda s: F.transform(s["found"], lambda f: F.struct(
                f["first"].alias("first"), f["last"].alias("last"), rule["priority"].alias("priority"),
                rule["k"].alias("rule"), rule["label"].alias("label"))))

    return F.flatten(F.transform(F.filter(table, lambda r: F.contains(words, r["keyword"])), places))


def _resolved(found: Column, strongest: int) -> Column:
    """``found`` without what lies within a stronger detection, or within a wider or earlier equal one."""
    reach = F.array_repeat(F.lit(-1), strongest + 1)  # how far detections of each priority reach so far
    none = F.array().cast("array<struct<first: int, last: int, priority: int, rule: int, label: string>>")
    return F.aggregate(
        F.array_sort(found), F.struct(reach.alias("reach"), none.alias("kept")),
        lambda s, d: F.struct(
            F.transform(s["reach"], lambda r, p: F.when(p == -d["priority"], F.greatest(r, -d["last"])).otherwise(r))
            .alias("reach"),
            F.when(F.array_max(F.slice(s["reach"], 1 - d["priority"], strongest + 1)) >= -d["last"], s["kept"])
            .otherwise(F.array_append(s["kept"], d)).alias("kept")),
        lambda s: s["kept"])


def scan(text: Column) -> Column:
    """struct(n_words, phrases, detections) of a whole text.

    Words are runs of ASCII letters and digits and of characters beyond ASCII, counted from 0.
    ``phrases`` has the label and first word of every place of the ``PHRASES``; ``detections`` has
    the label, priority, first and last word of every rule's match that no other suppresses.  A
    null text is empty, and an empty one has no words and no detections.
    """
    rules = signatures()
    base = [(label, 0, phrase, phrase) for phrase, label in PHRASES.items()]
    whole = F.coalesce(text, F.lit(""))
    kind = "array<struct<first: int, last: int, priority: int, rule: int, label: string>>"

    def read(parts: Column) -> Column:
        count = (F.size(parts) - (F.element_at(parts, 1) == "").cast("int")
                 - ((F.size(parts) > 1) & (F.element_at(parts, -1) == "")).cast("int"))
        joined = F.translate(F.concat(F.array_join(F.filter(parts, lambda w: w != ""), " "), F.lit(" ")),
                             _CAPITALS, _CAPITALS.lower())
        nothing = F.struct(F.array().cast(kind).alias("phrases"), F.array().cast(kind).alias("detections"))
        found = let(joined, lambda words: F.when(words.rlike(gate([r[2] for r in base + rules])), F.struct(
            _detections(words, base).alias("phrases"),
            _resolved(_detections(words, rules), max(r[1] for r in rules)).alias("detections"))).otherwise(nothing))
        return let(found, lambda f: F.struct(
            count.cast("long").alias("n_words"),
            F.transform(f["phrases"], lambda d: F.struct(d["label"].alias("label"), d["first"].cast("long").alias("first")))
            .alias("phrases"),
            F.transform(f["detections"], lambda d: F.struct(
                d["label"].alias("label"), (-d["priority"]).alias("priority"), d["first"].cast("long").alias("first"),
                (-d["last"]).cast("long").alias("last"))).alias("detections")))

    return let(F.split(whole, BETWEEN), read)

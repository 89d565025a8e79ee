"""Who is reported and who receives the message.

All functions take and return DataFrames of trimmed tables (see
``rollcall.sources.tables``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.settings import DEFAULT_SETTINGS, ReportSettings, as_date

ROSTER_COLUMNS = (
    "id", "ln", "fn", "bd", "sc", "nm", "gr", "ad", "cy", "st", "zc", "tl", "cl", "pg",
    "pem", "sem", "sn", "counselor", "u11", "ell", "tg", "ld", "lf", "sp", "hl", "da", "de",
    "dp", "rn",
)


def mailable_students(students: DataFrame, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Live students that are active and not kept out of mailings.

    These are the three tests the absence counts apply to every students row;
    a NULL in a tested column fails the test.
    """
    return students.where(
        (F.col("del") == 0)
        & (F.col("tg") == F.lit(""))
        & ~F.col("sp").isin(*settings.mail_excluded_programmes)
    )


def active_students(students: DataFrame, run_date, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Students rows that are reportable on ``run_date``; repeated rows stay."""
    d = as_date(run_date)
    return mailable_students(students, settings).where(
        ~F.col("gr").isin(*settings.non_student_grades)
        & (F.col("ed") <= F.lit(d))
        & F.col("sc").isin(*settings.reportable_schools)
    )


def eligible_contacts(contacts: DataFrame, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Contacts allowed to receive attendance messages; repeated rows stay."""
    return contacts.where(
        (F.col("em") != F.lit(""))
        & F.col("an").isin(*settings.consent_values)
        & ((F.col("pc") == F.lit("Y")) | (F.col("lw") == F.lit("Y")))
        & (F.col("del") == 0)
        & ~F.col("rl").isin(*settings.excluded_relationships)
        & (F.col("np") != 0)
    )


def language_fluency_codes(code_values: DataFrame) -> DataFrame:
    """Descriptions of the students' language-fluency codes."""
    return (code_values
            .where((F.col("tc") == F.lit("STU")) & (F.col("fc") == F.lit("LF")))
            .select(F.col("cd").alias("_lf_cd"), F.col("de").alias("ell")))


def student_roster(students: DataFrame, schools: DataFrame, staff: DataFrame,
                   code_values: DataFrame, run_date,
                   settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Active students with school name, counselor, language status and rank.

    One row per active students row times matching dimension rows.  The
    counselor is shown from grade 6 on.  ``rn`` numbers an id's rows, live
    first, then open rows, rows with an entry date, earliest entry, status
    tag, and finally school, number and the joined names for a stable order.
    """
    act = active_students(students, run_date, settings)
    school_names = schools.select(F.col("cd").alias("_sc_cd"), "nm")
    counselors = staff.select(F.col("sc").alias("_t_sc"), F.col("tn").alias("_t_tn"), "te")
    fluency = language_fluency_codes(code_values)
    joined = (act
              .join(school_names, act["sc"] == school_names["_sc_cd"], "left")
              .join(counselors, (act["cu"] == counselors["_t_tn"]) & (act["sc"] == counselors["_t_sc"]), "left")
              .join(fluency, act["lf"] == fluency["_lf_cd"], "left")
              .withColumn("counselor", F.when(F.col("gr") >= 6, F.col("te")).otherwise(F.lit("")))
              .withColumn("bd", F.to_date(F.col("bd"))))
    order = Window.partitionBy("id").orderBy(
        F.col("del").asc(),
        F.when(F.col("ld").isNull(), 0).otherwise(1).asc(),
        F.when(F.col("ed").isNull(), 0).otherwise(1).desc(),
        F.col("ed").asc_nulls_first(),
        F.col("tg").asc_nulls_first(),
        F.col("sc").asc_nulls_first(),
        F.col("sn").asc_nulls_first(),
        F.col("counselor").asc_nulls_first(),
        F.col("ell").asc_nulls_first(),
        F.col("nm").asc_nulls_first(),
    )
    return joined.withColumn("rn", F.row_number().over(order)).select(*ROSTER_COLUMNS)


def student_contacts(roster: DataFrame, contacts: DataFrame, schools_in_cohort,
                     settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Recipient list: each cohort roster row with every eligible contact e-mail.

    A student without an eligible contact keeps one row with an empty e-mail.
    Repeated (id, em, pem) triples are removed before NULLs become ''.
    """
    cohort = roster.where(F.col("sc").isin(*schools_in_cohort)).select("id", "pem")
    elig = eligible_contacts(contacts, settings).select(F.col("pid"), F.col("em"))
    return (cohort.join(elig, cohort["id"] == elig["pid"], "left")
            .select("id", "em", "pem")
            .distinct()
            .na.fill("", ["em", "pem"]))


def duplicate_active_students(roster: DataFrame) -> DataFrame:
    """Ids with two or more roster rows, with the schools of those rows."""
    return (roster.groupBy("id")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.array_sort(F.collect_set("sc")).alias("schools"))
            .where(F.col("n_rows") >= 2))


def contact_coverage(students: DataFrame, contacts: DataFrame, run_date,
                     settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """How each school's reportable students can be reached by e-mail.

    A student is reached through an eligible contact, else through a parent
    e-mail on one of its students rows at that school, else not at all.
    """
    act = active_students(students, run_date, settings).select("sc", "id").distinct()
    reachable_ids = eligible_contacts(contacts, settings).select(F.col("pid").alias("id")).distinct()
    parent_mail = (students.where(F.col("pem").isNotNull() & (F.col("pem") != F.lit("")))
                   .select("sc", "id").distinct().withColumn("_pem", F.lit(True)))
    flagged = (act
               .join(reachable_ids.withColumn("_con", F.lit(True)), "id", "left")
               .join(parent_mail, ["sc", "id"], "left"))
    with_contact = F.col("_con").isNotNull()
    parent_only = ~with_contact & F.col("_pem").isNotNull()
    return (flagged.groupBy("sc")
            .agg(F.count(F.lit(1)).alias("students"),
                 F.count(F.when(with_contact, 1)).alias("with_contact"),
                 F.count(F.when(parent_only, 1)).alias("parent_email_only"),
                 F.count(F.when(~with_contact & ~parent_only, 1)).alias("unreachable")))


"""Course rosters: group sign-up forms, enrolment exports and account files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.functions.text import SPACE_RUN

DEFAULT_SUFFIX = "@students.example.edu"
MAIL_COLUMNS = [f"student_mail_{i}" for i in range(1, 5)]
CONFIG_ENDING = "-kubeconfig.yaml"
STUDENT_FOLDER = "k8sconfigs/students/"
GROUP_FOLDER = "k8sconfigs/groups/"


def group_label(group_id: F.Column) -> F.Column:
    """``group-`` and the number zero-padded to at least two digits."""
    return F.format_string("group-%02d", group_id)


def group_members(forms: DataFrame, suffix: str = DEFAULT_SUFFIX) -> DataFrame:
    """One row per filled member slot: suffix removed (case-sensitive), then lower-cased."""
    slots = forms.unpivot(["id"], MAIL_COLUMNS, "slot", "mail").where(F.col("mail").isNotNull())
    return slots.select(group_label(F.col("id")).alias("group_id"),
                        F.lower(F.replace(F.col("mail"), F.lit(suffix), F.lit(""))).alias("member"))


def enrolled_members(lines: DataFrame, suffix: str = DEFAULT_SUFFIX) -> DataFrame:
    """Distinct members from an enrolment export: the text after the last tab of each
    address line, once the line is stripped and the role tag and suffix are removed."""
    stripped = F.regexp_replace(F.col("line"), f"^{SPACE_RUN}|{SPACE_RUN}\\z", "")
    cleaned = F.replace(F.replace(stripped, F.lit("\tStudent"), F.lit("")), F.lit(suffix), F.lit(""))
    return (lines.where(F.col("line").contains("@"))
            .select(F.substring_index(cleaned, "\t", -1).alias("member"))
            .distinct())


def config_names(files: DataFrame, folder: str) -> DataFrame:
    """``name`` and ``path`` of the configuration files directly in ``folder``."""
    name = F.expr(f"substring(path, {len(folder) + 1})")
    return (files.where(F.col("path").startswith(folder) & F.col("path").endswith(CONFIG_ENDING))
            .withColumn("_file", name)
            .where(~F.col("_file").contains("/"))
            .select(F.expr(f"left(_file, length(_file) - {len(CONFIG_ENDING)})").alias("name"),
                    "path"))


def created_accounts(files: DataFrame) -> DataFrame:
    return config_names(files, STUDENT_FOLDER).select(F.col("name").alias("member"))


def enrolled_without_account(lines: DataFrame, files: DataFrame,
                             suffix: str = DEFAULT_SUFFIX) -> DataFrame:
    """Enrolled members with no account file, sorted; the row count is their number."""
    return (enrolled_members(lines, suffix)
            .join(created_accounts(files), "member", "left_anti")
            .orderBy("member"))


def accounts_without_group(files: DataFrame, forms: DataFrame,
                           suffix: str = DEFAULT_SUFFIX) -> DataFrame:
    """Account holders who appear in no group, sorted."""
    members = group_members(forms, suffix).select("member")
    return (created_accounts(files).join(members, "member", "left_anti")
            .distinct().orderBy("member"))


def group_mail_assignment(files: DataFrame, forms: DataFrame,
                          suffix: str = DEFAULT_SUFFIX) -> DataFrame:
    """Each group configuration file paired with every member row of its group."""
    configs = config_names(files, GROUP_FOLDER).select(F.col("name").alias("group_id"),
                                                       F.col("path").alias("config_file"))
    return (group_members(forms, suffix).join(configs, "group_id")
            .select("group_id", F.concat(F.col("member"), F.lit(suffix)).alias("receiver"),
                    "config_file"))

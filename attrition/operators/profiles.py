"""Static player attributes, derived from accounts and the latest personal data."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from attrition.columns import USER_ID_COL
from attrition.functions.dates import age_in_years, days_between
from attrition.functions.parsing import parse_compact_date
from attrition.operators.cohort import GAME_PROJECT_ID, restrict_to_players
from attrition.operators.records import get_latest_records, skew_aware_join


def get_latest_personal_records(personal_data_df: DataFrame) -> DataFrame:
    """Return each player's latest records. Ties and duplicates are kept, and a null `created` ranks as latest."""
    return get_latest_records(personal_data_df, [USER_ID_COL], "created")


def build_profiles(
    sample_df: DataFrame,
    accounts_df: DataFrame,
    personal_data_df: DataFrame,
    as_of: date,
    *,
    project: int = GAME_PROJECT_ID,
    unknown_phone_counts: bool = True,
) -> DataFrame:
    """Return one row per sampled player and latest personal-data record, with ages computed on `as_of`.

    The warehouse stores "no phone" as the empty string, so by default a null phone counts as
    present. `unknown_phone_counts=False` treats it as absent.
    """
    players_df = restrict_to_players(
        accounts_df.filter(col("project_id") == project), sample_df
    )
    has_phone = coalesce(col("phone") != "", lit(unknown_phone_counts))
    return _join_latest_personal_records(players_df, personal_data_df).select(
        USER_ID_COL,
        age_in_years(parse_compact_date("birth_date"), as_of).alias("age"),
        "gender",
        "reg_country_name",
        days_between("register_ts", "login_first_ts").alias("days_between_reg_fl"),
        days_between("login_first_ts", "donate_first_ts").alias("days_between_fl_df"),
        col("return_ts").isNotNull().cast("int").alias("has_return_date"),
        has_phone.cast("int").alias("has_phone_number"),
    )


def _join_latest_personal_records(
    players_df: DataFrame, personal_data_df: DataFrame
) -> DataFrame:
    """Left join via an inner join plus an anti join, since Spark cannot split skewed keys on a left join's right side."""
    matched_df = skew_aware_join(
        get_latest_personal_records(personal_data_df), players_df, [USER_ID_COL]
    )
    unmatched_df = players_df.join(
        personal_data_df.select(USER_ID_COL).distinct(), USER_ID_COL, "left_anti"
    )
    return matched_df.unionByName(unmatched_df, allowMissingColumns=True)

"""DuckDB SQL that states what some jobs return, by job name, for tests against the Spark jobs.

Each statement runs over the feed tables registered as DuckDB views under
their table names. The statements live beside the code they describe.
"""

from __future__ import annotations

from ratehouse.plans.dimensions import DATE_KEY_LOOKUP_SQL, DIM_DATE_SQL
from ratehouse.plans.feed_reports import (
    CHECK_TITLE_KEY_CONFLICTS_SQL,
    DISTINCT_GENRE_STRINGS_SQL,
    HOT_TITLE_SKEW_REPORT_SQL,
    LATE_FILE_REPORT_SQL,
    RATING_SCORE_HISTOGRAM_SQL,
    REDELIVERED_FILE_REPORT_SQL,
    SAME_TITLE_NAME_GROUPS_SQL,
    SELECT_DISTINCT_RATING_LINES_SQL,
    USER_ACTIVITY_PROFILE_SQL,
)
from ratehouse.sources.feeds import (
    NORMALISE_RATING_FEED_SQL,
    NORMALISE_TITLE_FEED_SQL,
    REJECT_INVALID_RATING_LINES_SQL,
)

ORACLE_SQL: dict[str, str] = {
    "normalise_rating_feed": NORMALISE_RATING_FEED_SQL,
    "reject_invalid_rating_lines": REJECT_INVALID_RATING_LINES_SQL,
    "normalise_title_feed": NORMALISE_TITLE_FEED_SQL,
    "user_activity_profile": USER_ACTIVITY_PROFILE_SQL,
    "rating_score_histogram": RATING_SCORE_HISTOGRAM_SQL,
    "late_file_report": LATE_FILE_REPORT_SQL,
    "redelivered_file_report": REDELIVERED_FILE_REPORT_SQL,
    "build_dim_date": DIM_DATE_SQL,
    "date_key_lookup": DATE_KEY_LOOKUP_SQL,
    "hot_title_skew_report": HOT_TITLE_SKEW_REPORT_SQL,
    "select_distinct_rating_lines": SELECT_DISTINCT_RATING_LINES_SQL,
    "distinct_genre_strings": DISTINCT_GENRE_STRINGS_SQL,
    "check_title_key_conflicts": CHECK_TITLE_KEY_CONFLICTS_SQL,
    "same_title_name_groups": SAME_TITLE_NAME_GROUPS_SQL,
}

"""The DataFrame-level operators of the library in one place.

Every function takes and returns DataFrames (or columns), so operators can be
composed over any source: a Parquet table, a text log parsed by ``sources``,
or a stream.  The jobs in ``plans`` are these operators applied to a folder
of tables; ``streaming`` holds their Structured Streaming forms.
"""

from __future__ import annotations

from .functions.hashing import visitor_hash
from .functions.text import metric_line, money_text, ranking_report
from .functions.timecols import day_at, parse_at_offset, utc_text
from .operators.ordered import following_first, preceding_last, running_max_before, running_sum
from .operators.ranking import ranking_changes, top_n
from .plans.marketing import (blacklist_warnings, cap_clicks, channel_counts, clicks_by_province,
                              drop_uninstalls, rank_clicks)
from .plans.metrics import (gmv_running, merge_changes, metric_rows, only_inserts, registrations_running,
                            windowed_gmv)
from .plans.pages import counted_requests, late_requests, page_counts, rank_pages, with_watermark
from .plans.security import consecutive_fails, fail_bursts, repeated_fails
from .sources.access_log import ingest_access_log, only_pages
from .sources.changelog import (change_elements, ingest_trade_changes, ingest_user_changes, trade_change_rows,
                                user_change_rows)
from .sources.lines import ingest_feed, read_lines
from .sources.tables import read_table, register_view

__all__ = [
    # sources
    "read_table", "read_lines", "register_view", "ingest_feed", "ingest_access_log", "ingest_user_changes",
    "user_change_rows", "ingest_trade_changes", "trade_change_rows", "change_elements",
    # filters and projections
    "only_pages", "drop_uninstalls", "only_inserts", "metric_rows",
    # windows, counts and rankings
     "top_n",
    "ranking_changes", "ranking_report", "page_counts", "counted_requests", "rank_pages", "late_requests",
    "with_watermark", "channel_counts", "clicks_by_province",
    # traffic
    
    # detectors
    "rank_clicks", "cap_clicks", "blacklist_warnings", "fail_bursts", "repeated_fails", "consecutive_fails",
    
    # joins
    
    # running values and merges
    "running_sum", "running_max_before", "following_first", "preceding_last", "registrations_running",
    "gmv_running", "windowed_gmv", "merge_changes",
    # column functions
    "visitor_hash", "day_at", "parse_at_offset", "utc_text", "metric_line", "money_text",
]

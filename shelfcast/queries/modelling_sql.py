"""Reference SQL for the only ``modelling`` query that can be expressed in SQL."""

from shelfcast.queries.ingest_sql import BUILD_PANEL
from shelfcast.queries.shared_sql import fill_prices_sql, add_history_sql


def _build_output_summary_sql(
    stage: str, output_name: str, source_table: str, sales_expr: str = "sales"
) -> str:
    return f"""
    SELECT '{stage}' AS stage, '{output_name}' AS output, count(*) AS n_rows,
           count(DISTINCT (store_id, item_id)) AS n_series, min(date) AS first_date,
           max(date) AS last_date, sum({sales_expr})::BIGINT AS total_sales
    FROM {source_table}
    """


RUN_RESEARCH_STAGES = f"""
WITH panel AS ({BUILD_PANEL}),
training AS (SELECT * FROM panel WHERE split = 'training'),
validation AS (SELECT * FROM panel WHERE split = 'validation'),
complete AS (
    SELECT * FROM ({add_history_sql(fill_prices_sql("SELECT * FROM training"))})
    WHERE sales IS NOT NULL AND list_count(past_sales) = 15 AND list_count(past_prices) = 7)
{_build_output_summary_sql("setup", "training", "training")}
UNION ALL {_build_output_summary_sql("setup", "validation", "validation")}
UNION ALL {_build_output_summary_sql("quality", "cleaned", "training")}
UNION ALL {_build_output_summary_sql("quality", "categorical", "training", "NULL")}
UNION ALL {_build_output_summary_sql("quality", "numeric", "training")}
UNION ALL {_build_output_summary_sql("features", "encoded", "complete")}
UNION ALL {_build_output_summary_sql("preselection", "x", "complete", "NULL")}
UNION ALL {_build_output_summary_sql("preselection", "y", "complete")}
"""

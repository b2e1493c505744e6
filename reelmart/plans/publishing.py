"""Standard report publishing and ad hoc SQL queries over a stored warehouse."""

from collections.abc import Callable
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.concurrency import map_concurrently
from reelmart.functions.measures import MONEY_TOTAL, money_total
from reelmart.operators.frames import literal_rows, union_by_name
from reelmart.plans.provenance import get_stored_rules
from reelmart.plans.steps import get_or_create_warehouse, store_tables
from reelmart.reports import customers, films, loans, periods, stores
from reelmart.reports.queries import DEFAULT_AS_OF
from reelmart.sources.source import Source
from reelmart.star.model import Star
from reelmart.star.rules import DEFAULT, STRICT, Rules
from reelmart.star.schema import TABLES
from reelmart.storage.warehouse import Warehouse

RENTAL_AND_RETURN_WEEKDAYS_SQL = """
    SELECT went_out.day_name AS rental_day,
           came_back.day_name AS return_day,
           count(*) AS total_rentals,
           count_if(is_late_return = 1) AS late_returns
    FROM fact_rental
    JOIN dim_date AS went_out ON went_out.date_key = date_key_rental
    JOIN dim_date AS came_back ON came_back.date_key = date_key_return
    GROUP BY went_out.day_name, came_back.day_name
"""

# On-demand reports that are not published.
ADDITIONAL_REPORTS = {
    "duration_by_film": films.duration_by_film,
    "customer_cohort_retention": customers.cohort_retention,
    "revenue_period_totals": periods.revenue_period_totals,
    "store_month_scorecard": stores.store_month_scorecard,
    "rental_payment_balance": loans.rental_payment_balance,
    "daily_rentals_on_loan": loans.daily_rentals_on_loan,
}


class ReportDefinition(NamedTuple):
    """A published report's query, and the column summed as a control total so consumers can verify completeness."""

    answer: Callable[[Star], DataFrame]
    control_column: str


def get_report_definitions(
    as_of: date | None = None, rules: Rules = DEFAULT
) -> dict[str, ReportDefinition]:
    """Return the reports published after a load, keyed by name. The strict rules override four and add one."""
    return _default_reports(as_of) | (_strict_reports(as_of) if rules is STRICT else {})


def _default_reports(as_of: date | None) -> dict[str, ReportDefinition]:
    return {
        "top_films_by_rentals": ReportDefinition(
            films.top_films_by_rentals, "total_rentals"
        ),
        "top_films_by_revenue": ReportDefinition(
            films.top_films_by_revenue, "total_revenue"
        ),
        "top_actors": ReportDefinition(films.top_actors, "total_rentals"),
        "category_popularity": ReportDefinition(
            films.category_popularity, "total_rentals"
        ),
        "duration_by_category": ReportDefinition(
            films.duration_by_category, "total_rentals"
        ),
        "late_return_films": ReportDefinition(films.late_return_films, "total_rentals"),
        "top_customers_by_rentals": ReportDefinition(
            customers.top_customers_by_rentals, "total_rentals"
        ),
        "top_customers_by_revenue": ReportDefinition(
            customers.top_customers_by_revenue, "total_revenue"
        ),
        "geographic_activity": ReportDefinition(
            customers.geographic_activity, "total_rentals"
        ),
        "store_rentals": ReportDefinition(stores.store_rentals, "total_rentals"),
        "store_revenue": ReportDefinition(stores.store_revenue, "total_revenue"),
        "store_scorecard": ReportDefinition(stores.store_scorecard, "total_revenue"),
        "staff_performance": ReportDefinition(
            stores.staff_performance, "total_rentals"
        ),
        "monthly_rentals": ReportDefinition(periods.monthly_rentals, "total_rentals"),
        "monthly_revenue": ReportDefinition(periods.monthly_revenue, "total_revenue"),
        "unreturned_rentals": ReportDefinition(
            partial(loans.unreturned_rentals, as_of=as_of), "replacement_cost"
        ),
        "unreturned_exposure": ReportDefinition(
            loans.unreturned_exposure, "total_replacement_value"
        ),
    }


def _strict_reports(as_of: date | None) -> dict[str, ReportDefinition]:
    revenue_via_rentals = partial(films.top_films_by_revenue, through_rentals=True)
    unreturned_oldest_first = partial(
        loans.unreturned_rentals, as_of=as_of, oldest_first=True
    )
    return {
        "top_films_by_revenue": ReportDefinition(revenue_via_rentals, "total_revenue"),
        "late_return_films": ReportDefinition(
            partial(films.late_return_films, places=2), "total_rentals"
        ),
        "store_scorecard": ReportDefinition(
            partial(stores.store_scorecard, idle_stores=False), "total_revenue"
        ),
        "duration_by_film": ReportDefinition(
            partial(films.duration_by_film, fold_names=True), "total_rentals"
        ),
        "unreturned_rentals": ReportDefinition(
            unreturned_oldest_first, "replacement_cost"
        ),
    }


def publish_reports(warehouse: Warehouse, as_of: date | None = None) -> DataFrame:
    """Replace every standard report in the ``reports`` area, and return each one's row count and control total.

    All reports read the same warehouse snapshot and are published atomically.
    """
    star = Star(warehouse.pinned())
    reports_area = warehouse.area("reports")
    reports = get_report_definitions(as_of, get_stored_rules(warehouse))
    reports_area.replace(
        dict(
            zip(
                reports,
                map_concurrently(lambda report: report.answer(star), reports.values()),
            )
        )
    )

    def select_control_values(name: str) -> DataFrame:
        value = F.col(reports[name].control_column).cast(MONEY_TOTAL).alias("value")
        return reports_area[name].select(
            F.lit(name).alias("report_name"), F.lit(True).alias("is_row"), value
        )

    report_names_df = literal_rows(
        warehouse.spark, [(name,) for name in reports], report_name="string"
    )
    totals = F.count("is_row").alias("row_count"), money_total("value").alias(
        "control_total"
    )
    return (
        union_by_name([report_names_df, *map(select_control_values, reports)])
        .groupBy("report_name")
        .agg(*totals)
    )


def publish_business_reports(
    spark: SparkSession,
    source_dir: str,
    location: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Publish the standard reports at ``location``, loading the default star schema first if the warehouse is new."""
    return publish_reports(
        get_or_create_warehouse(
            spark, Source.from_extracts(spark, source_dir), location, TABLES
        ),
        as_of,
    )


def publish_business_reports_strict(
    spark: SparkSession,
    source_dir: str,
    location: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Publish the standard reports at ``location``, loading the strict star schema first if the warehouse is new."""
    source = Source.from_extracts(spark, source_dir)
    return publish_reports(
        get_or_create_warehouse(spark, source, location, TABLES, STRICT), as_of
    )


def adhoc_warehouse_sql(
    spark: SparkSession,
    source_dir: str,
    location: str | None = None,
    question: str = RENTAL_AND_RETURN_WEEKDAYS_SQL,
    tables: tuple[str, ...] = ("dim_date", "fact_rental"),
) -> DataFrame:
    """Run a SQL query against the warehouse at ``location``, loading the given tables first if it is new.

    The default query counts rentals and late returns by rental weekday and return weekday.
    """
    warehouse = Warehouse(spark, location)
    if not warehouse:
        store_tables(Source.from_extracts(spark, source_dir), warehouse, tables)
    return warehouse.sql(question)

"""Exploration report: the results of nine exploratory queries on the feeds, in one text file."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from newstide.files import write_text
from newstide.operators.profiling import compute_control_totals
from newstide.plans import exploration
from newstide.scratch import create_scratch_folder
from newstide.session import create_local_dataframe, map_concurrently
from newstide.sinks.results import ResultSink
from newstide.text import format_table

REPORT_FILE = "exploration_report.txt"
ROWS_SHOWN = 20


@dataclass(frozen=True)
class Section:
    """A report query and the column its preview is sorted by."""

    query: Callable[[SparkSession, str], DataFrame]
    shown_by: str
    ascending: bool = True

    @property
    def name(self) -> str:
        """The query name, also used for the table that stores its full result."""
        return self.query.__name__


SECTIONS = (
    Section(exploration.table_counts, "table_name"),
    Section(exploration.severe_events, "goldsteinscale"),
    Section(exploration.top_actor_countries, "total_events", ascending=False),
    Section(exploration.country_score_tone, "avg_goldstein"),
    Section(exploration.mentions_per_event, "total_mentions", ascending=False),
    Section(exploration.top_organizations, "mentions", ascending=False),
    Section(exploration.top_themes, "freq", ascending=False),
    Section(exploration.quadclass_distribution, "quadclass"),
    Section(exploration.lowest_tone_per_country, "actiongeo_countrycode"),
)


def exploration_report_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the exploration report and return each section's row count and control total.

    Each section's full result is written as a table in ``output``, and its top rows to ``exploration_report.txt``.
    """
    sink = ResultSink(output or create_scratch_folder(spark, "report"))

    def run_section(section: Section) -> tuple[DataFrame, str]:
        df = section.query(spark, data_dir)
        sink.write(section.name, df)
        stored = sink.read(spark, section.name, df.schema)
        sort_key = (
            stored[section.shown_by].asc()
            if section.ascending
            else stored[section.shown_by].desc()
        )
        return stored, format_table(
            stored.columns, stored.orderBy(sort_key, *stored.columns).take(ROWS_SHOWN)
        )

    results, previews = zip(*map_concurrently(spark, run_section, SECTIONS))
    names = [section.name for section in SECTIONS]
    numbered_names = list(enumerate(names, start=1))
    parts = (
        f"[{number}] {name}\n\n{preview}\n"
        for (number, name), preview in zip(numbered_names, previews)
    )
    write_text(spark, f"{sink.location}/{REPORT_FILE}", "\n".join(parts))
    totals = compute_control_totals(
        dict(zip(names, results)), ["globaleventid"]
    ).withColumnRenamed("table_name", "query_name")
    sections = create_local_dataframe(
        spark, numbered_names, "section int, query_name string"
    )
    return sections.join(totals, "query_name").select(
        "section", "query_name", "row_count", "control_total"
    )

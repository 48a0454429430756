"""Jobs that load and maintain the dimension tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmart.jobs.layers import read_requests
from trailmart.operators.dimensions import (
    union_dimensions,
    distinct_hours,
    build_id_mapping,
    find_new_members,
    parse_member_lines,
    rekey_dimension,
    time_dimension,
)
from trailmart.operators.regions import parse_ip_ranges
from trailmart.operators.topics import parse_topic_rules
from trailmart.plans.combine import run_together, remap_values
from trailmart.plans.snapshots import snapshot
from trailmart.sources import layouts
from trailmart.sources.layouts import (
    LABEL_DIMENSIONS,
    LOCATION,
    TIME,
    TOPIC,
    Dimension,
    TableLayout,
)
from trailmart.sources.recovery import CheckpointJournal, StagingArea
from trailmart.sources.tables import ParquetTable, open_dimension_table, open_table
from trailmart.sources.text_files import read_lookup_lines, read_member_lines

ID_MAP = TableLayout("old_id BIGINT, new_id BIGINT")


def load_dimension_files(
    spark: SparkSession, *, member_files: str, dimensions: str, quarantine: str
) -> None:
    """Append the `<id> <label>` lines of the member files to the four label dimensions.

    The files are `referer.dat`, `topic.dat`, `pcormove.dat` and `location.dat`. Members are not
    deduplicated by id or label. Malformed lines and unknown files are appended to the quarantine.
    """
    lines = parse_member_lines(read_member_lines(spark, member_files))
    target = F.col("dimension")
    quarantine_table = open_table(spark, quarantine, layouts.REJECTED_MEMBER_LINES)
    writes = [partial(quarantine_table.append, lines.filter(target.isNull()))]
    for dimension in LABEL_DIMENSIONS:
        members = lines.filter(target == dimension.name).withColumnRenamed(
            "label", dimension.label
        )
        writes.append(
            partial(open_dimension_table(spark, dimensions, dimension).append, members)
        )
    run_together(spark, writes)


def build_time_dimension(
    spark: SparkSession, *, star_table: str, dimensions: str
) -> None:
    """Rebuild the time dimension from the partition dates and hours in the star table.

    Ids are reassigned, so hits loaded with the old ids must be reloaded.
    """
    star = open_table(spark, star_table, layouts.STAR).read()
    open_dimension_table(spark, dimensions, TIME).replace(time_dimension(star))


def extend_dimensions(
    spark: SparkSession, *, ip_ranges: str, rules: str, dimensions: str
) -> DataFrame:
    """Insert new areas and topics from the lookup files into their dimensions.

    The job is idempotent and preserves existing ids. Returns the inserted members.
    """
    areas = parse_ip_ranges(read_lookup_lines(spark, ip_ranges))
    topics = parse_topic_rules(read_lookup_lines(spark, rules))
    candidates = {
        LOCATION: areas.select(F.col("area").alias(LOCATION.label)),
        TOPIC: topics.select("topic").filter(F.col("topic") != ""),
    }
    writes = [partial(_add_members, dimensions, *entry) for entry in candidates.items()]
    return union_dimensions(
        dict(zip(candidates, run_together(spark, writes), strict=True))
    )


def extend_time_dimension(
    spark: SparkSession,
    *,
    request_table: str,
    dimensions: str,
    from_detail: bool = False,
) -> None:
    """Add the partition dates and hours of new requests to the time dimension, preserving ids.

    Run this before a star load, which leaves `timeid` null for hours missing from the dimension.
    """
    requests = read_requests(spark, request_table, from_detail)
    _add_members(dimensions, TIME, distinct_hours(requests).dropna())


def _add_members(store: str, dimension: Dimension, candidates: DataFrame) -> DataFrame:
    table = open_dimension_table(
        candidates.sparkSession, store, dimension
    ).create_if_absent()
    new_members = snapshot(find_new_members(table.read(), candidates))
    table.append(new_members)
    return new_members


def rekey_star_topics(
    spark: SparkSession, *, star_table: str, dimensions: str, work_folder: str
) -> None:
    """Reassign the topic dimension's surrogate keys and rewrite the star table to match.

    The new dimension, the old-to-new id mapping and the remapped hits are staged in `work_folder`
    before either table is modified. Restart an interrupted job with the same folder so that no
    hit is remapped twice. Each later rekeying needs a new folder.
    """
    star = open_table(spark, star_table, layouts.STAR)
    topics = open_dimension_table(spark, dimensions, TOPIC)
    rekeyed_topics = open_dimension_table(spark, work_folder, TOPIC)
    id_map = ParquetTable(spark, f"{work_folder}/id_map", ID_MAP)

    def stage_new_ids() -> None:
        rekeyed_topics.replace(rekey_dimension(topics.read(), TOPIC.label))
        id_map.replace(
            build_id_mapping(topics.read(), rekeyed_topics.read(), TOPIC.label)
        )

    def rekey_hits() -> DataFrame:
        return remap_values(star.read(), TOPIC.key, id_map.read())

    def rewrite_tables() -> None:
        staging = StagingArea(spark, f"{work_folder}/staged")
        star.replace_partitions(staging.stage("rekey", rekey_hits))
        topics.replace(rekeyed_topics.read())

    journal = CheckpointJournal(spark, f"{work_folder}/journal")
    journal.claim(star_table, dimensions)
    journal.once("plan-ids", stage_new_ids)
    journal.once("rewrite-tables", rewrite_tables)

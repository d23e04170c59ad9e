"""Physical plans: column pruning at the scan, the number of shuffles, and
no Python evaluation anywhere."""

from __future__ import annotations

import re

import pytest

from edgelytics.plans import enrichment, ingest, records, traffic


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def exchanges(plan: str) -> int:
    return len(re.findall(r"Exchange (hashpartitioning|rangepartitioning|SinglePartition|RoundRobin)", plan))


def test_node_report_reads_three_columns_and_shuffles_four_times(spark, sf001):
    plan = plan_of(traffic.node_report(spark, sf001))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schemas and all(s == "struct<kafka_partition:int,kafka_offset:bigint,value:string>" for s in schemas)
    # De-duplication, panes, windows and the final sort.
    assert exchanges(plan) == 4


@pytest.mark.parametrize(
    "job",
    [enrichment.request_classes, enrichment.device_families, enrichment.media_attributes,
     enrichment.request_identity, enrichment.http_fields, enrichment.delivery_topology, enrichment.log_calendar],
)
def test_enrichment_shuffles_only_to_deduplicate(spark, sf001, job):
    assert exchanges(plan_of(job(spark, sf001))) == 1


@pytest.mark.parametrize(
    "job",
    [traffic.node_report, traffic.bits_per_second, traffic.peak_byte_seconds, enrichment.edge_log_enrichment,
     enrichment.sessions_per_user, records.trap_ingest, records.connection_ingest, records.feed_entry_ingest,
     records.word_counts, records.char_counts,
     ingest.irregular_lines],
)
def test_no_python_evaluation(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "FlatMapGroupsInPandas" not in plan


def test_filters_reach_the_scan(spark, sf001):
    df = records.session_event_flatten(spark, sf001).where("timestamp_received > 0")
    assert "PushedFilters: [IsNotNull(timestamp_received), GreaterThan(timestamp_received,0)]" in plan_of(df)


def test_parsing_and_enrichment_are_shuffle_free(spark, sf001):
    from edgelytics.operators import enrich, logs
    from edgelytics.sources.tables import read_table
    from edgelytics.sources.topic import topic_lines

    lines = topic_lines(read_table(spark, sf001, "cdn_log_records"))
    enriched = enrich.enrich_edge_logs(logs.parse_edge_logs(lines))
    assert exchanges(plan_of(enriched)) == 0
    assert exchanges(plan_of(logs.parse_midtier_logs(lines))) == 0

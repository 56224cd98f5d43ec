"""Run jobs in a dedicated Spark application and read task metrics from its event log."""

import json
from collections import defaultdict
from dataclasses import dataclass
from pathlib import Path

from punctua.catalog import recording_jobs
from punctua.session import build_session
from tests.support.session import FAST_STARTUP_CONF


@dataclass
class EventLogSummary:
    """Shuffle records read per task, grouped by job and stage, and the text of all physical plans."""

    rows_read: dict[str, dict[int, list[int]]]
    plans: list[str]


def trace_jobs(names: list[str], recording: str, folder: Path) -> EventLogSummary:
    """Run the named jobs and summarize the event log. Must be called in a fresh process.

    Partition sizes are scaled down so that small tables behave like large ones.
    """
    conf = {
        "spark.checkpoint.dir": str(folder / "shared"),
        "spark.eventLog.compress": "false",
        "spark.eventLog.dir": str(folder),
        "spark.eventLog.enabled": "true",
        "spark.eventLog.rolling.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.warehouse.dir": str(folder / "warehouse"),
    }
    spark = build_session("punctua-trace", "local[*]", FAST_STARTUP_CONF | conf)
    for name in names:
        spark.sparkContext.setLocalProperty("job", name)
        recording_jobs()[name](spark, recording).write.format("noop").mode(
            "overwrite"
        ).save()
    log_path = folder / spark.sparkContext.applicationId
    spark.stop()
    return _read(log_path)


def _read(log_path: Path) -> EventLogSummary:
    summary = EventLogSummary(defaultdict(dict), [])
    reads_by_stage = {}
    with log_path.open(encoding="utf-8") as lines:
        for event in map(json.loads, lines):
            if event["Event"] == "SparkListenerStageSubmitted":
                stage_id, job = (
                    event["Stage Info"]["Stage ID"],
                    event["Properties"]["job"],
                )
                reads_by_stage[stage_id] = summary.rows_read[job][stage_id] = []
            elif "Task Metrics" in event:
                records_read = event["Task Metrics"]["Shuffle Read Metrics"][
                    "Total Records Read"
                ]
                reads_by_stage[event["Stage ID"]].append(records_read)
            elif "physicalPlanDescription" in event:
                summary.plans.append(event["physicalPlanDescription"])
    return summary

"""The daily ETL job as four stages that a scheduler can run, monitor and retry individually.

Each stage writes its tables as JSON, followed by a manifest with their schemas, so the next stage reads
them with their original types. The manifest also records the upstream stage's attempt id, so rerunning a
stage invalidates all downstream stages.
"""

import uuid
from dataclasses import asdict, dataclass
from functools import partial
from json import JSONDecodeError

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from txnlake.folders import Location
from txnlake.models.enrich import enrich
from txnlake.operators import rules
from txnlake.plans.etl import LoadGuard, commit_load
from txnlake.quality import gate
from txnlake.quality.report import QualityReport
from txnlake.schema import CLEAN_TABLE, FIELDS, REJECTED_TABLE
from txnlake.scratch import scratch_scope, store
from txnlake.session import run_concurrently
from txnlake.sources import text_files
from txnlake.sources.deliveries import read_deliveries
from txnlake.sources.warehouse import Warehouse

STAGES = ("extract", "validate", "transform", "load")


class StageNotReadyError(RuntimeError):
    """Raised when a required upstream stage has not succeeded."""


@dataclass(frozen=True)
class StagedRun:
    """A run that loads the CSV files in `feed_folder` into `warehouse`. Each run needs its own `work_folder`.

    If the feed does not pass the `guard`, validation fails and blocks the downstream stages.
    """

    feed_folder: str
    work_folder: str
    warehouse: Warehouse
    guard: LoadGuard = LoadGuard()
    multi_line: bool = False

    def finished(self) -> list[str]:
        """Return the stages that have succeeded against the current upstream output."""
        return list(self._manifests())

    def report(self) -> QualityReport:
        """Return the quality report. The validate stage must have succeeded."""
        return QualityReport(**self._manifest("validate")["report"])

    def resume(self, through: str = STAGES[-1]) -> list[str]:
        """Run the pending stages, up to and including `through`, and return their names."""
        pending = list(STAGES[len(self.finished()) : STAGES.index(through) + 1])
        for stage in pending:
            self.run_stage(stage)
        return pending

    def run_stage(self, stage: str) -> None:
        """Run one stage, whether or not it has run before."""
        index = STAGES.index(stage)
        upstream_attempt = (
            self._manifest(STAGES[index - 1])["attempt"] if index else None
        )
        stage_fn = (self._extract, self._validate, self._transform, self._load)[index]
        self._manifest_file(stage).write_json({})
        with scratch_scope(self.warehouse.spark):
            metadata = stage_fn()
        self._manifest_file(stage).write_json(
            {"attempt": uuid.uuid4().hex, "follows": upstream_attempt, **metadata}
        )

    def _extract(self) -> dict:
        spark = self.warehouse.spark
        deliveries = read_deliveries(
            spark, self.feed_folder, multi_line=self.multi_line, detect_sequence=True
        )
        feed = deliveries.feed(missing_tokens=True).select("arrival_seq", *FIELDS)
        return self._hand_over("extract", feed=feed, malformed=deliveries.malformed())

    def _validate(self) -> dict:
        tagged = store(
            gate.tag_feed(self._take_over("extract", "feed")), compression="zstd"
        )
        report = QualityReport.of(rules.count_tagged(tagged))
        self.guard.check(report)
        metadata = self._hand_over(
            "validate",
            clean=rules.accepted(tagged),
            rejected=gate.quarantine_rows(tagged),
        )
        return metadata | {"report": asdict(report)}

    def _transform(self) -> dict:
        return self._hand_over(
            "transform", enriched=enrich(self._take_over("validate", "clean"))
        )

    def _load(self) -> dict:
        clean = self._take_over("transform", "enriched")
        rejected = self._take_over("validate", "rejected")
        malformed = self._take_over("extract", "malformed")
        commit_load(
            self.warehouse, {CLEAN_TABLE: clean, REJECTED_TABLE: rejected}, malformed
        )
        return {}

    def _folder(self, stage: str) -> Location:
        return Location(self.warehouse.spark, self.work_folder) / stage

    def _manifest_file(self, stage: str) -> Location:
        return self._folder(stage) / "manifest.json"

    def _manifests(self) -> dict[str, dict]:
        manifests, upstream_attempt = {}, None
        for stage in STAGES:
            manifest_file = self._manifest_file(stage)
            try:
                manifest = manifest_file.read_json() if manifest_file.exists() else {}
            except JSONDecodeError:
                break
            if not manifest or manifest["follows"] != upstream_attempt:
                break
            manifests[stage], upstream_attempt = manifest, manifest["attempt"]
        return manifests

    def _manifest(self, stage: str) -> dict:
        manifests = self._manifests()
        if stage not in manifests:
            raise StageNotReadyError(
                f"stage '{stage}' has not succeeded in {self.work_folder}"
            )
        return manifests[stage]

    def _hand_over(self, stage: str, **tables: DataFrame) -> dict:
        folder = self._folder(stage)
        writes = [
            partial(text_files.write_json, df, (folder / name).path)
            for name, df in tables.items()
        ]
        run_concurrently(self.warehouse.spark, *writes)
        return {"schemas": {name: df.schema.jsonValue() for name, df in tables.items()}}

    def _take_over(self, stage: str, table: str) -> DataFrame:
        schema = StructType.fromJson(self._manifest(stage)["schemas"][table])
        return text_files.read_json(
            self.warehouse.spark, (self._folder(stage) / table).path, schema
        )

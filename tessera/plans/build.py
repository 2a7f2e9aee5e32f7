"""One report build: facts -> catalog, layout and cells -> report.

``ReportBuild`` derives every intermediate table lazily from the source
tables. With ``persist`` the aggregated facts are written once as a Parquet
table in the shared work area, so catalog, layout and cells all come from one
read of them, and a lost executor never recomputes the joins behind them. Jobs
that use the facts once leave it off, and so read only the columns they need.
"""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators import catalog as cat
from tessera.operators import cells as cl
from tessera.operators import facts as fx
from tessera.operators import layout as lay
from tessera.operators import pivot as pv
from tessera.operators.joins import BROADCAST_MAX_ROWS, bounded_broadcast
from tessera.session import work_dir
from tessera.sources.tables import Sources


class ReportBuild:
    """Every table of one report run over all tenants at once."""

    def __init__(self, sources: Sources, *, match_group: bool = False, persist: bool = False,
                 max_broadcast_rows: int = BROADCAST_MAX_ROWS, writes: DataFrame | None = None):
        """``writes`` may give the per-(file, attribute) aggregated metadata
        directly, e.g. merged from stored micro-batches; by default it is
        aggregated from ``sources.file_metadata``."""
        self.sources = sources
        self._writes = writes
        self.match_group = match_group
        self.persist = persist
        self.max_broadcast_rows = max_broadcast_rows

    # -- facts ---------------------------------------------------------------
    @cached_property
    def files(self) -> DataFrame:
        """Active, classified files with applicants: one row per file."""
        s = self.sources
        return fx.report_files(s.case_file, s.classification, s.applicant)

    @cached_property
    def writes(self) -> DataFrame:
        """Active metadata aggregated per (tenant, file, group, variable)."""
        if self._writes is not None:
            return self._writes
        return fx.attribute_writes(self.sources.file_metadata)

    @cached_property
    def facts(self) -> DataFrame:
        """Aggregated facts with reject reason; stored once when persisting."""
        df = fx.aggregated_facts(self.files, self.writes)
        return self._store(df, "facts")

    @cached_property
    def accepted(self) -> DataFrame:
        """Aggregated facts with every required field present."""
        return self.facts.where(F.col("reason").isNull())

    @cached_property
    def rejected(self) -> DataFrame:
        """Aggregated facts missing a required field, with the reason."""
        return self.facts.where(F.col("reason").isNotNull())

    # -- catalog -------------------------------------------------------------
    @cached_property
    def catalog(self) -> DataFrame:
        """``tenant, row_no, group_name, variable, alias, column_key``."""
        return cat.number_catalog(self.accepted)

    @cached_property
    def targets(self) -> DataFrame:
        """Per (tenant, variable), the catalog row its values land in."""
        return cat.lookup_first_variable(self.catalog)

    @cached_property
    def columns(self) -> DataFrame:
        """Per tenant: ``n_columns`` and ``column_keys`` in row_no order."""
        return cat.tenant_columns(self.catalog)

    # -- layout --------------------------------------------------------------
    @cached_property
    def layout(self) -> DataFrame:
        """Distinct ``tenant, pais, code, creation_date, status``."""
        return lay.distinct_layout(self.accepted)

    @cached_property
    def first(self) -> DataFrame:
        """Per (tenant, code), the first layout row and the rows sharing the code."""
        return lay.first_records(self.layout)

    # -- cells ---------------------------------------------------------------
    @cached_property
    def targeted(self) -> DataFrame:
        """Accepted aggregated facts with the ``row_no`` their values land in."""
        small = self.checked(self.catalog if self.match_group else self.targets)
        if self.match_group:
            return cl.targeted_facts(self.accepted, small, None, match_group=True)
        return cl.targeted_facts(self.accepted, None, small)

    def checked(self, small: DataFrame) -> DataFrame:
        """A catalog-sized side of a join, broadcast if a count finds it small. Without
        stored facts a count would work them all out once more, so the choice is left
        to adaptive execution, which knows the size by then."""
        return bounded_broadcast(small, self.max_broadcast_rows) if self.persist else small

    @cached_property
    def cells(self) -> DataFrame:
        """``tenant, code, row_no, value, seq, file_id, written_at``."""
        return cl.last_write_wins(self.targeted)

    # -- report --------------------------------------------------------------
    @cached_property
    def report(self) -> DataFrame:
        """``tenant, pais, code, creation_date, status, cells array<string>``."""
        return pv.report_rows(self.layout, self.first, self.cells, self.columns)

    @cached_property
    def tenants(self) -> DataFrame:
        """Tenants present in case_file (one row each)."""
        return self.sources.case_file.select("tenant").distinct()

    def stored_report(self) -> DataFrame:
        """The report written once, partitioned by tenant, and read back, so
        per-tenant consumers read only their partition."""
        if not self.persist:
            return self.report
        spark = self.facts.sparkSession
        path = work_dir(spark, "builds", self.build_id, "report")
        self.report.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("tenant").parquet(path)
        return spark.read.schema(self.report.schema).parquet(path).select(*self.report.columns)

    def _store(self, df: DataFrame, name: str) -> DataFrame:
        if not self.persist:
            return df
        spark = df.sparkSession
        path = work_dir(spark, "builds", self.build_id, name)
        df.write.mode("overwrite").parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    def remove_stored(self) -> tuple[int, int]:
        """Delete the tables this build has stored; returns their files and bytes.

        Call it once the results are written elsewhere: DataFrames still derived
        from this build can't be read afterwards. Other builds' tables stay."""
        if "build_id" not in self.__dict__:
            return 0, 0
        spark = self.sources.case_file.sparkSession
        folder = spark._jvm.org.apache.hadoop.fs.Path(work_dir(spark, "builds", self.build_id))
        storage = folder.getFileSystem(spark._jsc.hadoopConfiguration())
        content = storage.getContentSummary(folder)
        removed = content.getFileCount(), content.getLength()
        storage.delete(folder, True)
        return removed

    @cached_property
    def build_id(self) -> str:
        """A fresh folder name for this build's stored tables."""
        return uuid.uuid4().hex

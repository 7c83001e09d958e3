"""Recovery testing that injects a failure during the fact load and restarts the warehouse run."""

from pyspark.sql import DataFrame, SparkSession

from creaseline.plans.warehouse import Warehouse
from creaseline.sources.readers import Source
from creaseline.sources.table import BATCH, Table


class SimulatedFailure(RuntimeError):
    """Raised to deliberately interrupt a run during a recovery test."""


class _FailingTable(Table):
    def append(
        self,
        rows: DataFrame,
        origin: str = BATCH,
        batch_id: int | None = None,
        sized_by: DataFrame | None = None,
    ) -> None:
        """Simulate a cluster failure by writing some of the new rows and raising before the commit."""
        self._write(self.arranged(rows.filter("innings = 1"), sized_by), origin)
        raise SimulatedFailure(f"Stopped while appending to {self.path}")


class _FailingWarehouse(Warehouse):
    def table(self, model: str) -> Table:
        table = super().table(model)
        return (
            _FailingTable(self.spark, table.path)
            if model == "fct_deliveries"
            else table
        )


def simulate_restart(
    spark: SparkSession, source: Source, target: str
) -> dict[str, DataFrame]:
    """Build into ``target``, fail partway through the fact load, rerun the build, and return the models.

    The two runs share no state other than what is persisted in storage.
    """
    try:
        _FailingWarehouse(spark, target).build(source)
    except SimulatedFailure:
        return Warehouse(spark, target).build(source)
    raise RuntimeError(
        "The run finished without being stopped, so the drill proved nothing"
    )

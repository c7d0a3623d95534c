"""Helpers for staging a dataset's flat tables as job inputs."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, percentile_approx

from shoptrail.sources.archive import Archive
from shoptrail.sources.workspace import Workspace


def stage_archive(workspace: Workspace, *batches: DataFrame) -> Archive:
    """Create an archive in the workspace and append each batch separately."""
    archive = Archive(
        workspace.spark, workspace.path("archive"), discard=workspace.remove
    )
    for batch in batches:
        archive.append(batch)
    return archive


def split_into_loads(df: DataFrame, by: Column, num_loads: int = 3) -> list[DataFrame]:
    """Split rows into similarly sized loads by ascending ranges of the non-null integer ``by``."""
    quantiles = [load_no / num_loads for load_no in range(1, num_loads)]
    bounds = df.agg(percentile_approx(by, quantiles, 100)).first()[0] or []
    above_bounds = [lit(True), *(by > bound for bound in bounds), lit(False)]
    return [
        df.filter(above_lower & ~above_upper)
        for above_lower, above_upper in pairwise(above_bounds)
    ]

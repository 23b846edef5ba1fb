"""Configuration shared by all pipeline stages of one installation."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from scanledger.functions.names import DELIMITER
from scanledger.operators.cohort import Cohort
from scanledger.sources.catalog import Catalog
from scanledger.sources.downloads import DownloadTree


@dataclass(frozen=True)
class Site:
    """A catalog with its settings and storage paths.

    `state` is the folder for reports and checkpoints. `shipped` lists the zips that are treated as already
    written although they are no longer in `archives`.
    """

    catalog: Catalog
    downloads: DownloadTree
    archives: str
    inventory: str
    state: str
    cohort: Cohort = Cohort()
    delimiter: str = DELIMITER
    shipped: DataFrame | None = None

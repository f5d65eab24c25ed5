"""Raw and cleaned input tables shared by the queries."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from factorlake.ml.model import ReturnModel, load_registered_model
from factorlake.operators.evaluation import join_forecasts_to_returns
from factorlake.operators.fetches import get_latest_documents
from factorlake.operators.identifiers import universe_shares
from factorlake.operators.prices import get_latest_bars
from factorlake.operators.reports import build_silver_rows
from factorlake.session import ensure_parallelism
from factorlake.sources.tables import get_input_path, read_input

LIVE_MODEL = "live"


@dataclass(frozen=True)
class Inputs:
    """Input table reader. ``inputs["universe"]`` reads a raw table; the methods clean or combine tables."""

    spark: SparkSession
    data_dir: str

    def __getitem__(self, name: str) -> DataFrame:
        return read_input(self.spark, self.data_dir, name)

    def path(self, name: str) -> str:
        return get_input_path(self.data_dir, name)

    def fetches(self) -> DataFrame:
        """Read the fetch log, repartitioned if needed: documents compress into few files but are expensive to parse."""
        return ensure_parallelism(self["fact_documents"], "fetch_id")

    def documents(self) -> DataFrame:
        """Return the parsed facts from each company's latest document."""
        return get_latest_documents(self.fetches())

    def silver(self) -> DataFrame:
        """Return the stored reports as typed silver-layer rows."""
        return build_silver_rows(self["stored_reports"])

    def prices(self) -> DataFrame:
        """Return the closing prices from each ticker's latest download."""
        return get_latest_bars(self["price_bars"])

    def shares(self) -> DataFrame:
        """Return shares outstanding from the universe table."""
        return universe_shares(self["universe"])

    def market(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the prices, universe and shares outstanding DataFrames."""
        return self.prices(), self["universe"], self.shares()

    def lookups(self) -> tuple[DataFrame, DataFrame]:
        """Return the ticker lookup tables: quote snapshots and directory pages."""
        return self["quote_snapshots"], self["ticker_directories"]

    def pairs(self) -> DataFrame:
        """Join the latest forecasts to their realized returns."""
        return join_forecasts_to_returns(self["forecasts"], self["feature_rows"])

    def model(self, name: str = LIVE_MODEL) -> ReturnModel:
        """Load a saved model by name."""
        return load_registered_model(self["saved_models"], name)

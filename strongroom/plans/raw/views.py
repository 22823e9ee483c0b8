"""Row-level transformations for the raw layer. Both support batch and streaming DataFrames."""

from pyspark.sql import DataFrame

from strongroom.functions.text import normalise
from strongroom.sources.catalog import EXTRACTS, Extract

RAW_VIEWS = {extract.view: extract for extract in EXTRACTS.values()}


def clean_text(df: DataFrame, extract: Extract) -> DataFrame:
    """Trim padding and set missing values to null, without casting or removing invalid values."""
    return df.withColumns({column: normalise(column) for column in extract.columns})


def build_typed_view(df: DataFrame, extract: Extract) -> DataFrame:
    """Cast cleaned strings to their warehouse types and widths, and add ``record_source``."""
    typed_df = df.withColumns(
        {column: parse(column) for column, parse in extract.readers.items()}
    )
    return typed_df.selectExpr(
        *extract.columns, f"'{extract.system.upper()}' AS record_source", "load_ts"
    )

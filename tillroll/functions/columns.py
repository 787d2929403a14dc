"""Column helpers for DataFrames with arbitrary schemas."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, xxhash64


def quoted_col(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def unique_column_name(candidate: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that is not used in any of the DataFrames."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    while candidate.lower() in existing_names:
        candidate += "_"
    return candidate


def row_hash(df: DataFrame) -> Column:
    """Hash each row. Maps and variants are cast to strings because Spark cannot hash them."""
    return xxhash64(
        *(
            (
                quoted_col(name).cast("string")
                if "map<" in dtype or "variant" in dtype
                else quoted_col(name)
            )
            for name, dtype in df.dtypes
        )
    )

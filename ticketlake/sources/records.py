"""Export DataFrames as JSON Lines."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnan, when

from ticketlake.functions.columns import as_column

# By default Spark omits null fields and truncates timestamps to milliseconds.
JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def export_records(df: DataFrame, path: str) -> None:
    """Write the DataFrame to a new directory as UTF-8 JSON Lines with explicit nulls and ISO timestamps.

    JSON does not support NaN, so it is written as null.
    """
    float_columns = [
        name for name, data_type in df.dtypes if data_type in ("float", "double")
    ]
    cleaned_df = df.withColumns(
        {name: when(~isnan(as_column(name)), as_column(name)) for name in float_columns}
    )
    cleaned_df.write.options(**JSON_OPTIONS).json(path)

"""Per-document annotation columns computed by a Python function."""

import uuid
from collections.abc import Callable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from cardmill.llm.text import text_or_empty


def annotate_documents(
    docs: DataFrame, annotator: Callable[[str], Mapping], schema_ddl: str
) -> DataFrame:
    """Add the columns in `schema_ddl`, populated by calling `annotator` on each text.

    Only the text column is sent to Python, in Arrow batches. Other columns stay in the JVM, and there is no shuffle.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(schema)

    @F.arrow_udf(schema)
    def annotate_texts(texts: pa.Array) -> pa.Array:
        return pa.array([annotator(text.as_py()) for text in texts], arrow_type)

    # Mark the UDF nondeterministic so that Spark does not re-evaluate it for every filter on its result.
    annotate_udf = annotate_texts.asNondeterministic()
    temp_col = f"_{uuid.uuid4().hex}"
    annotated_df = docs.withColumn(temp_col, annotate_udf(text_or_empty()))
    return annotated_df.withColumns(
        {name: F.col(temp_col)[name] for name in schema.names}
    ).drop(temp_col)

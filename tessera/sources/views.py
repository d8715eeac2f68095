"""SQL text over raw tables.

A job can be stated as SQL over the raw tables by name.  The tables are handed
to ``spark.sql`` as arguments of the statement, which gives them names of their
own, so a view of the same name that the caller has stays as it is.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from tessera.sources.tables import read_table


def sql_over_tables(spark: SparkSession, tables_dir: str, names: tuple[str, ...],
                    statement: str) -> DataFrame:
    """Run ``statement`` with each of ``names`` standing for that table of ``tables_dir``.

    A name counts as a table where it follows FROM or JOIN.  The statement may
    not hold braces.
    """
    listed = "|".join(map(re.escape, names))
    bound = re.sub(rf"\b(FROM|JOIN)\s+({listed})\b", r"\1 {\2}", statement, flags=re.IGNORECASE)
    return spark.sql(bound, **{name: read_table(spark, tables_dir, name) for name in names})

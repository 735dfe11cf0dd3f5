"""Keep request credentials out of shared storage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from restframe.functions.text import quoted
from restframe.sources.keys import row_digest


class CredentialVault:
    """Allows ``requests`` to be checkpointed without its potentially sensitive columns.

    The ``connection`` column and all columns containing a map, such as headers and cookies, are sensitive.
    They are recomputed from ``requests`` and joined back if needed; otherwise the optimizer prunes the join.
    """

    def __init__(self, requests: DataFrame) -> None:
        self._requests = requests
        self._names = requests.columns
        self._secret = [
            name
            for name, dtype in requests.dtypes
            if "map<" in dtype or name == "connection"
        ]

    def sealed_row(self) -> Column:
        """Return a struct of the non-sensitive columns and a digest of the full row."""
        safe_columns = (
            quoted(name) for name in self._names if name not in self._secret
        )
        return F.struct(row_digest(*self._names).alias("_seal"), *safe_columns)

    def unseal(self, df: DataFrame) -> DataFrame:
        """Replace the redacted ``_row`` with all request columns, under internal aliases resolved by ``columns``."""
        by_digest = self._requests.groupBy(row_digest(*self._names).alias("_seal"))
        secrets = by_digest.agg(
            F.first(F.struct(F.lit(True), *map(quoted, self._secret))).alias("_secrets")
        )
        secrets_sql = "coalesce(_secrets, raise_error('the requests changed while they were read'))"
        restored_columns = (
            f"{secrets_sql if name in self._secret else '_row'}.{quoted(name)} AS _own{index}"
            for index, name in enumerate(self._names)
        )
        joined = df.join(secrets, F.expr("_row._seal = _seal"), "left")
        return joined.selectExpr(
            *(name for name in df.columns if name != "_row"), *restored_columns
        )

    def columns(self) -> list[Column]:
        """Return the request columns produced by ``unseal``, aliased to their original names."""
        return [
            F.col(f"_own{index}").alias(name) for index, name in enumerate(self._names)
        ]

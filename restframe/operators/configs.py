"""Validate and run a table of scan configurations.

``restframe.protocol.config`` defines the format. Each configuration is parsed into regular columns, so
a single job can run scans with different pagination rules, request budgets and routes.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType

from restframe.functions.arrow import map_values
from restframe.functions.http import (
    REQUEST_PARTS,
    entry_names,
    format_map_entries,
    with_entry,
)
from restframe.functions.json import json_at, parse_json
from restframe.functions.text import full_match, non_empty, to_integer
from restframe.protocol import config
from restframe.protocol.messages import ENCODINGS, MAP_FIELDS
from restframe.protocol.routes import route_problem
from restframe.protocol.settings import Connection, is_pattern
from restframe.protocol.tokens import PATH_PATTERN
from restframe.sources.api import Api, Keep, parse_settings, settings_column

_SQL_TYPES = {
    str: "STRING",
    int: "BIGINT",
    bool: "BOOLEAN",
    dict: "MAP<STRING, STRING>",
}


def parse_configs(configs: DataFrame, column: str = "conf") -> DataFrame:
    """Parse the JSON config in ``column`` for each row's base ``url``, without sending any requests.

    Adds the fields of the first request, the structs ``paging``, ``policy`` and ``connection``, the
    configured ``num_partitions``, and ``problem``, which is null for a valid row and otherwise the first
    that applies of ``no_url``, ``bad_json``, ``bad_type``, ``bad_budget``, ``bad_filter`` and ``bad_cursor``.
    """
    fields_ddl = ", ".join(
        f"{name}: {_SQL_TYPES[field_type]}"
        for name, (field_type, _) in config.FIELDS.items()
    )
    parsed_cols = {
        "_given": json_at("_document", "$", f"struct<{fields_ddl}>"),
        "_members": json_at("_document", "$", "map<string, variant>"),
    }
    field_exprs = [f"{_build_field_sql(name)} AS _{name}" for name in config.FIELDS]
    cookie_value_sql = "if(startswith(v, k || '='), substr(v, length(k) + 2), v)"
    settings = {
        "endpoint": F.col("_endpoint"),
        "method": F.col("_requestMethod"),
        "params": F.col("_params"),
        "headers": F.col("_headers"),
        "form": F.col("_data"),
        "cookies": F.expr(f"transform_values(_cookies, (k, v) -> {cookie_value_sql})"),
        "paging": _build_paging(),
        "policy": _build_policy(),
        "connection": _build_connection(),
        "num_partitions": F.col("_numPartitions"),
    }
    return (
        configs.withColumn("_document", parse_json(column))
        .withColumns(parsed_cols)
        .selectExpr("*", *field_exprs, f"{_well_typed()} AS _well_typed")
        .withColumns(settings)
        .withColumn("problem", _get_validation_error())
        .drop(
            column,
            "_document",
            *parsed_cols,
            "_well_typed",
            *(f"_{name}" for name in config.FIELDS),
        )
    )


def check_routes(scans: DataFrame, defaults: Connection = Connection()) -> DataFrame:
    """Check each valid scan's connection settings without connecting, and add a ``route_problem`` column.

    The executors load the same files and apply the same checks as the live client; see ``route_problem``.
    """

    def check_route(connection: str) -> str | None:
        return route_problem(
            parse_settings(Connection, connection).filled_from(defaults)
        )

    route = F.when(F.isnull("problem"), settings_column(F.col("connection")))
    return scans.withColumn(
        "route_problem", map_values(check_route, StringType(), route)
    )


def run_scans(
    api: Api, scans: DataFrame, key: str, keep: Keep | Sequence[str] = ("value",)
) -> DataFrame:
    """Run each valid row from ``parse_configs`` as its own pagination chain and return the attempt log."""
    settings = ("paging", "policy", "connection")
    valid_df = scans.where("problem IS NULL").select(key, *REQUEST_PARTS, *settings)
    paging, policy, connection = map(F.col, settings)
    return api.follow(valid_df, paging, policy, connection=connection, keep=keep)


def audit_requests(api: Api, scans: DataFrame, key: str) -> DataFrame:
    """Run the scans and return the request sent by each attempt, omitting header, form and cookie values."""
    cursor = F.col("cursor")
    cursor_name = F.col("paging.cursor_name")
    request_maps = {
        location: F.when(
            (F.col("paging.cursor_in") == location) & cursor.isNotNull(),
            with_entry(location, cursor_name, cursor),
        ).otherwise(F.col(location))
        for location in MAP_FIELDS
    }
    return run_scans(api, scans, key, keep=()).select(
        key,
        F.col("attempt_no").cast("int"),
        "method",
        "request_url",
        format_map_entries(request_maps["params"]).alias("params"),
        entry_names(request_maps["headers"]).alias("header_names"),
        entry_names(request_maps["form"]).alias("form_names"),
        entry_names(request_maps["cookies"]).alias("cookie_names"),
        "status",
    )


def report_outcomes(api: Api, scans: DataFrame, key: str) -> DataFrame:
    """Run the scans and report each outcome, so that truncated scans aren't mistaken for complete ones."""
    metrics = Keep(
        {"n_chars": F.length("value"), "is_json": parse_json("value").isNotNull()}
    )
    is_page = F.col("outcome") == "page"
    summary_df = (
        run_scans(api, scans, key, metrics)
        .groupBy(key)
        .agg(
            F.max("end").alias("outcome"),
            F.count("*").alias("attempts"),
            F.count_if(F.col("outcome") == "failed").alias("failed"),
            F.count_if(is_page).alias("pages"),
            F.sum(F.when(is_page, F.col("n_chars"))).alias("n_chars"),
            F.max_by("is_json", F.when(is_page, F.col("page_index"))).alias(
                "last_page_json"
            ),
        )
    )
    invalid_df = scans.where("problem IS NOT NULL").select(
        key, F.lit("unusable").alias("outcome")
    )
    count_cols = ["attempts", "failed", "pages", "n_chars"]
    return summary_df.unionByName(invalid_df, allowMissingColumns=True).fillna(
        0, count_cols
    )


def _build_field_sql(name: str) -> str:
    """Return SQL for a field's value or its default. Nulls, including null map values, count as missing."""
    field_type, default = config.FIELDS[name]
    value = f"_given.{name}"
    if field_type is dict:
        return f"coalesce(map_filter({value}, (k, v) -> v IS NOT NULL), map())"
    return value if default is None else f"coalesce({value}, {default!r})"


def _well_typed() -> str:
    """Return a SQL predicate checking that every known field is null or has its expected type."""
    names_by_type = {
        expected_type: ", ".join(
            f"'{name}'"
            for name, (field_type, _) in config.FIELDS.items()
            if field_type is expected_type
        )
        for expected_type in _SQL_TYPES
    }
    return f"""forall(map_entries(_members), m -> CASE
        WHEN is_variant_null(m.value) THEN true
        WHEN m.key IN ({names_by_type[str]}) THEN schema_of_variant(m.value) = 'STRING'
        WHEN m.key IN ({names_by_type[bool]}) THEN schema_of_variant(m.value) = 'BOOLEAN'
        WHEN m.key IN ({names_by_type[int]})
            THEN schema_of_variant(m.value) = 'BIGINT' AND try_cast(m.value AS BIGINT) >= 0
        WHEN m.key IN ({names_by_type[dict]})
            THEN forall(map_values(try_cast(m.value AS MAP<STRING, VARIANT>)),
                        text -> schema_of_variant(text) IN ('VOID', 'STRING')) IS TRUE
        ELSE true
    END)"""


def _get_map_entry(field: str, name: str, default: str | None = None) -> Column:
    entry = f"try_element_at(_{field}, '{name}')"
    return F.expr(entry if default is None else f"coalesce({entry}, '{default}')")


def _map_values(key: Column, mapping: Mapping[str, str]) -> Column:
    return F.try_element_at(
        F.create_map(*map(F.lit, chain.from_iterable(mapping.items()))), key
    )


def _named_struct(**fields: Column) -> Column:
    return F.struct(*(column.alias(name) for name, column in fields.items()))


def _build_paging() -> Column:
    """Build the pagination rule struct. Fields with an unsupported format are null."""
    condition = _get_map_entry("paginator", "validationFilter")
    suffix = _get_map_entry("paginatorAttr", "eval", "")

    def extract_group(group: int) -> Column:
        patterns = (rf"\A{pattern}\z" for pattern in config.FILTER_PATTERNS)
        return F.concat(
            *(F.regexp_extract(condition, pattern, group) for pattern in patterns)
        )

    template = F.concat(
        F.lit("{cursor}"), F.regexp_extract(suffix, config.SUFFIX_PATTERN, 1)
    )
    rule = _named_struct(
        token_path=_get_map_entry("paginator", "key", "$"),
        test=_map_values(extract_group(1), config.CONDITION_OPERATORS),
        operand=extract_group(2),
        advance=_map_values(
            _get_map_entry("paginatorAttr", "type"), config.ADVANCE_MODES
        ),
        step=to_integer(_get_map_entry("paginatorAttr", "incStep", "1")),
        template=F.when(full_match(suffix, config.SUFFIX_PATTERN), template),
        cursor_in=_map_values(
            _get_map_entry("paginatorAttr", "reqLocation"), config.CURSOR_LOCATION_MAP
        ),
        cursor_name=_get_map_entry("paginatorAttr", "attrName"),
    )
    return F.when(F.size("_paginator") > 0, rule)


def _build_policy() -> Column:
    return F.expr(f"""struct(
            _numValues AS max_requests,
            int(NULL) AS max_tries,
            _waitMili AS pause_ms,
            _waitMili AS retry_wait_ms,
            _maxRedirects AS max_redirects,
            _connectTimeoutMili AS connect_timeout_ms,
            _readTimeoutMili AS read_timeout_ms,
            if(lower(_compress) IN {ENCODINGS}, lower(_compress), 'none') AS compress,
            _autoDecompress AS decompress
        )""")


def _build_connection() -> Column:
    return _named_struct(
        proxy=F.expr("'http://' || _proxyHost || ':' || nullif(_proxyPort, 0)"),
        verify_tls=F.col("_verifySslCerts"),
        **{
            name: _get_map_entry("sslContext", key)
            for key, name in config.TLS_STRING_FIELDS.items()
        },
        **{
            name: F.split(_get_map_entry("sslContext", key), config.LIST_SEPARATOR)
            for key, name in config.TLS_LIST_FIELDS.items()
        },
    )


def _get_validation_error() -> Column:
    operator = F.col("paging.test")
    operand = F.col("paging.operand")
    is_valid_operand = (
        F.when(operator.isin("lt", "le", "gt", "ge"), to_integer(operand).isNotNull())
        .when(operator != "matches", True)
        .otherwise(
            map_values(
                is_pattern, BooleanType(), F.when(operator == "matches", operand)
            )
        )
    )
    is_valid_filter = full_match(
        "paging.token_path", PATH_PATTERN
    ) & is_valid_operand.eqNullSafe(True)
    cursor_fields = ("advance", "step", "template", "cursor_in", "cursor_name")
    return (
        F.when(~non_empty("url"), "no_url")
        .when(F.isnull("_given"), "bad_json")
        .when(~F.col("_well_typed"), "bad_type")
        .when(
            F.expr("num_partitions NOT BETWEEN 1 AND policy.max_requests"), "bad_budget"
        )
        .when(F.isnull("paging"), None)
        .when(~is_valid_filter, "bad_filter")
        .when(
            F.expr(" OR ".join(f"paging.{field} IS NULL" for field in cursor_fields)),
            "bad_cursor",
        )
    )

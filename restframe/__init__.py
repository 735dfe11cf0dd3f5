"""Paginated HTTP APIs as Spark tables and streams."""

from importlib import import_module

# Exports are imported lazily so that a task loads only the modules it needs.
_EXPORTS = {
    "functions.json": ["json_token"],
    "operators.changes": ["Entity"],
    "operators.failures": ["handle_failures"],
    "operators.lookups": ["Lookup"],
    "operators.records": ["records"],
    "protocol.settings": ["Connection", "Paging", "Policy"],
    "session": ["prepare"],
    "sources.api": ["Api", "ExpressionPaging", "Keep", "PagingChoice"],
    "sources.live": ["LiveApi"],
    "sources.recorded": ["RecordedApi"],
    "sources.rest": ["create_view", "read_api", "read_api_stream", "register"],
    "table": ["Table"],
}
_EXPORT_TO_MODULE = {
    name: module for module, names in _EXPORTS.items() for name in names
}

__all__ = sorted(_EXPORT_TO_MODULE)


def __getattr__(name: str) -> object:
    if name not in _EXPORT_TO_MODULE:
        raise AttributeError(f"module {__name__!r} has no attribute {name!r}")
    return getattr(import_module(f"{__name__}.{_EXPORT_TO_MODULE[name]}"), name)

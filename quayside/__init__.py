"""Load, validate and query published foreign-trade statistics with Spark."""

from quayside.dashboard import Dashboard
from quayside.jobs.file_store import FileStore
from quayside.jobs.update import run_update, update_warehouse
from quayside.jobs.warehouse import Warehouse
from quayside.operators.filters import TradeFilter
from quayside.page import write_page
from quayside.runtime import build_session
from quayside.sources.folder import FolderFiles
from quayside.sources.landing import PolledFiles
from quayside.sources.published import PublishedTables

__all__ = [
    "Dashboard",
    "FileStore",
    "FolderFiles",
    "PolledFiles",
    "PublishedTables",
    "TradeFilter",
    "Warehouse",
    "build_session",
    "run_update",
    "update_warehouse",
    "write_page",
]

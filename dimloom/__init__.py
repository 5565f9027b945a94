"""Sync warehouse dimension tables from change data capture (CDC) streams with PySpark."""

from dimloom.config import SyncConfig
from dimloom.jobs.daily import DailyMerge
from dimloom.jobs.sync import backfill, rebuild, sync
from dimloom.jobs.warehouse import Warehouse
from dimloom.operators.skew import salted_count
from dimloom.session import build_session
from dimloom.sources.parquet import Dataset
from dimloom.sources.positions import StartPosition
from dimloom.streaming.dimensions import start_sync
from dimloom.streaming.runner import StreamOptions, run_with_restarts

__all__ = [
    "DailyMerge",
    "Dataset",
    "StartPosition",
    "StreamOptions",
    "SyncConfig",
    "Warehouse",
    "backfill",
    "build_session",
    "rebuild",
    "run_with_restarts",
    "salted_count",
    "start_sync",
    "sync",
]

"""Folder layout of one deployment: the requests table, its load log, backups and outputs."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Lake:
    """Paths under one root folder on shared storage."""

    root: str

    @property
    def requests(self) -> str:
        return f"{self.root}/requests"

    @property
    def merged_rows(self) -> str:
        """The past rows that the latest backfill put into the requests table."""
        return f"{self.root}/merged_rows"

    @property
    def load_log(self) -> str:
        return f"{self.root}/load_log"

    @property
    def backup(self) -> str:
        return f"{self.root}/raw_backup"

    @property
    def rejects(self) -> str:
        return f"{self.root}/rejects"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    def mart(self, name: str) -> str:
        return f"{self.root}/marts/{name}"

    @property
    def check_history(self) -> str:
        return f"{self.root}/checks/history"

    def failures(self, test_name: str) -> str:
        return f"{self.root}/checks/failures/{test_name}"

    @property
    def exports(self) -> str:
        return f"{self.root}/exports"

    @property
    def stream_checkpoint(self) -> str:
        return f"{self.root}/stream/checkpoint"

    @property
    def changes(self) -> str:
        return f"{self.root}/stream/changes"

    def kept_mart(self, name: str) -> str:
        """A mart that each load brings up to date."""
        return f"{self.root}/kept_marts/{name}"

    @property
    def mart_changes(self) -> str:
        return f"{self.root}/kept_marts/changes"

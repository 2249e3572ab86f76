"""Fault injection for testing job recovery on real data."""

from __future__ import annotations

from bindery.sources.snapshots import WriteListener


class InjectedFailureError(Exception):
    """Raised inside a job to simulate a failure during a recovery drill."""


def fail_after_write(table: str) -> WriteListener:
    """Return a listener that fails the job immediately after it writes ``table``."""

    def listener(written_table: str) -> None:
        if written_table == table:
            raise InjectedFailureError(
                f"stopped by a recovery drill after writing {table}"
            )

    return listener

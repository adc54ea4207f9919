"""Made-up export files, and a record of which files the tasks open."""

import os
from collections.abc import Callable
from pathlib import Path
from types import SimpleNamespace

from sunledger.sources import text_files
from sunledger.sources.files import arrow_location
from tests.support.tables import EXPORT_HEADER, SLOT, parse_ts, make_export_line


def make_export_bytes(
    n_readings: int, kwh: float = 1.0, start: str = "2023-01-01"
) -> bytes:
    """An export with so many consecutive readings."""
    lines = (
        make_export_line(parse_ts(start) + step * SLOT, kwh)
        for step in range(n_readings)
    )
    return "\n".join([EXPORT_HEADER, *lines, ""]).encode()


def track_file_opens(
    monkeypatch, folder: Path, timeouts: dict[bytes, int] | None = None
) -> Callable[[], list[str]]:
    """A function that tells the names of the files opened since it was last called.

    The files named in ``timeouts`` fail to open so many times first.
    """
    log = folder / "opened.log"
    log.touch()

    def watched_location(location: str):
        file_system, base = arrow_location(location)

        def open_input_file(path: bytes):
            name = os.path.basename(path)
            with open(log, "ab") as record:
                record.write(name + b"\n")
            if timeouts and log.read_bytes().splitlines().count(name) <= timeouts.get(
                name, 0
            ):
                raise TimeoutError("no answer")
            return file_system.open_input_file(path)

        methods = {
            "open_input_file": open_input_file,
            "get_file_info": file_system.get_file_info,
        }
        return SimpleNamespace(**methods), base

    def opened() -> list[str]:
        names = sorted(log.read_text().splitlines())
        log.write_text("")
        return names

    monkeypatch.setattr(text_files, "arrow_location", watched_location)
    return opened

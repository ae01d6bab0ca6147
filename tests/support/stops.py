"""Fault injection for simulating a job failure just before a file is published."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from hailgrid.sources.folders import Folder


@contextmanager
def stop_before_publishing(marker: str) -> Iterator[None]:
    """Inject a failure before publishing a file whose path contains ``marker``, and assert that the block raises."""
    original_publish = Folder.publish_text

    def publish_or_fail(folder: Folder, name: str, text: str = "") -> None:
        if marker in f"{folder.path}/{name}":
            raise OSError("simulated stop")
        original_publish(folder, name, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="simulated stop"
    ):
        patch.setattr(Folder, "publish_text", publish_or_fail)
        yield

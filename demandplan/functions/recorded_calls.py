"""Model calls that are recorded one by one, so that work begun again doesn't repeat them."""

from __future__ import annotations

import hashlib
import json
import sys
import uuid
from collections.abc import Callable

from pyarrow import fs
from pyspark import cloudpickle

# Calls are made on executors, which need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:"):
        path = "/" + path[5:].lstrip("/")
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


class RecordedCalls:
    """A model function that writes every reply to a shared folder as it arrives, and answers from there.

    Each reply is a small file named by the digest of model and prompt. A task
    that is run again, or a later job with the same `folder`, therefore sends
    only what has no recorded reply. A failed call is recorded for its `run`
    alone: other runs send it again. Two copies of a task at work at the same
    time (speculative execution) can both send a prompt.
    """

    def __init__(self, client: Callable[[str, str], str], folder: str, run: str):
        self.client, self.folder, self.run = client, folder.rstrip("/"), run

    def __call__(self, model: str, prompt: str) -> str:
        files, base = _file_system(self.folder)
        name = hashlib.sha256(json.dumps([model, prompt]).encode()).hexdigest()
        place = f"{base}/{name[:2]}/{name}"
        reply, failed = self._read(files, f"{place}.reply"), self._read(files, f"{place}.{self.run}.error")
        if reply is not None:
            return reply
        if failed is not None:
            raise RuntimeError(failed)
        try:
            reply = self.client(model, prompt)
            if reply is None:
                raise ValueError("the model gave no reply")
        except Exception as exc:
            self._write(files, f"{place}.{self.run}.error", str(exc) or type(exc).__name__)
            raise
        self._write(files, f"{place}.reply", reply)
        return reply

    @staticmethod
    def _read(files: fs.FileSystem, path: str) -> str | None:
        if files.get_file_info(path).type == fs.FileType.NotFound:
            return None
        with files.open_input_stream(path) as f:
            return f.read().decode("utf-8", "surrogatepass")

    @staticmethod
    def _write(files: fs.FileSystem, path: str, text: str) -> None:
        """Write beside the file first, so that a stop never leaves half a reply."""
        files.create_dir(path.rsplit("/", 1)[0], recursive=True)
        part = f"{path}.{uuid.uuid4().hex}"
        with files.open_output_stream(part) as f:
            f.write(text.encode("utf-8", "surrogatepass"))
        files.move(part, path)

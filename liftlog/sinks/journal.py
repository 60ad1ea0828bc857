"""A journal of requests sent and answered, kept outside the tasks that send them.

Spark runs a task again when its worker is lost, and may run a slow one twice at the same
time. A request to a paid model must not be repeated with it, and a reply that has
arrived must not be lost with it. So each attempt claims a request in the journal before
it sends it, and enters the reply as soon as it is there. An attempt sends a request only
if its own claim is the only one; otherwise it takes over the other attempt's reply.

On a disk every attempt keeps one log, which the others read as it grows. So a journal has
as many files as attempts, however many requests there are. An object store shows a file
only once it is complete. There every request has a folder of its own with small files: one
for each claim, named after the attempt, and one for the reply.
"""

from __future__ import annotations

import hashlib
import json
import time
import uuid
from collections.abc import Callable, Hashable, Iterator, Sequence

from pyarrow.fs import FileSelector, FileSystem, FileType, LocalFileSystem

REPLY = "reply"
#: Seconds between two looks for a reply that another attempt is waiting for.
LOOK_AGAIN = 0.5


def open_folder(uri: str) -> tuple[FileSystem, str]:
    """The file system and path of ``uri``, with Hadoop's names for S3 understood."""
    for scheme in ("s3a://", "s3n://"):
        if uri.startswith(scheme):
            uri = "s3://" + uri.removeprefix(scheme)
    if uri.startswith("file:/") and not uri.startswith("file://"):
        uri = "file://" + uri.removeprefix("file:")
    return FileSystem.from_uri(uri)


class RequestJournal:
    """One attempt's view of the journal in the folder ``uri``."""

    def __init__(self, uri: str) -> None:
        self.files, self.root = open_folder(uri)
        self.attempt = uuid.uuid4().hex

    def _folder(self, key: Hashable) -> str:
        return f"{self.root}/{hashlib.sha256(repr(key).encode()).hexdigest()}"

    def _write(self, path: str, text: str) -> None:
        with self.files.open_output_stream(path) as out:
            out.write(text.encode("utf-8", "surrogatepass"))

    def claim(self, key: Hashable) -> bool:
        """Whether this attempt, and no other one, may send the request."""
        folder = self._folder(key)
        names = {f.base_name for f in self.files.get_file_info(FileSelector(folder, allow_not_found=True))}
        if names:
            return False
        self.files.create_dir(folder)
        self._write(f"{folder}/{self.attempt}", "")
        return {f.base_name for f in self.files.get_file_info(FileSelector(folder))} == {self.attempt}

    def enter(self, key: Hashable, reply: str | None) -> None:
        self._write(f"{self._folder(key)}/{REPLY}", json.dumps([reply]))

    def reply(self, key: Hashable) -> list[str | None]:
        """The reply in a list, which is empty while there is none."""
        path = f"{self._folder(key)}/{REPLY}"
        if self.files.get_file_info(path).type == FileType.NotFound:
            return []
        with self.files.open_input_stream(path) as data:
            try:
                return json.loads(data.read())
            except ValueError:  # still being written
                return []

    def answers(
        self, keys: Sequence[Hashable], send: Callable[[int], str | None], patience: float
    ) -> Iterator[tuple[int, str | None]]:
        """The place of each of ``keys`` with its reply, from ``send(place)`` or another attempt.

        Replies that other attempts still wait for get ``patience`` seconds after
        this attempt's own are in. Those of a lost attempt never come and are null.
        """
        theirs = []
        for place, key in enumerate(keys):
            if self.claim(key):
                answer = send(place)
                self.enter(key, answer)
                yield place, answer
            else:
                theirs.append(place)
        deadline = time.monotonic() + patience
        while theirs:
            waiting = []
            for place in theirs:
                if found := self.reply(keys[place]):
                    yield place, found[0]
                else:
                    waiting.append(place)
            theirs = waiting
            if theirs and time.monotonic() >= deadline:
                yield from ((place, None) for place in theirs)
                return
            if theirs:
                time.sleep(LOOK_AGAIN)


class RequestLog(RequestJournal):
    """A journal on a disk: a log for each attempt in the folder ``uri``."""

    def __init__(self, uri: str) -> None:
        super().__init__(uri)
        self.files.create_dir(self.root)
        self.log = self.files.open_output_stream(f"{self.root}/{self.attempt}")
        self.own: set[str] = set()
        #: Requests that others claimed, with their replies in a list as soon as they are there.
        self.theirs: dict[str, list[str | None]] = {}
        self.read_to: dict[str, int] = {}

    def _note(self, *entry: str | None) -> None:
        self.log.write(json.dumps(entry).encode() + b"\n")

    def _look(self) -> None:
        """Takes in what other attempts have noted since the last look."""
        for file in self.files.get_file_info(FileSelector(self.root)):
            start = self.read_to.get(file.base_name, 0)
            if file.base_name == self.attempt or file.size == start:
                continue
            with self.files.open_input_file(file.path) as log:
                log.seek(start)
                news = log.read()
            news = news[: news.rfind(b"\n") + 1]  # the last entry may still be being written
            self.read_to[file.base_name] = start + len(news)
            for key, *reply in map(json.loads, news.splitlines()):
                self.theirs[key] = reply or self.theirs.get(key, [])

    def claim(self, key: Hashable) -> bool:
        name = repr(key)
        self._look()
        if name in self.own or name in self.theirs:
            return False
        self.own.add(name)
        self._note(name)
        self._look()
        return name not in self.theirs

    def enter(self, key: Hashable, reply: str | None) -> None:
        self._note(repr(key), reply)

    def reply(self, key: Hashable) -> list[str | None]:
        self._look()
        return self.theirs.get(repr(key), [])


def open_journal(uri: str) -> RequestJournal:
    """One attempt's view of the journal in the folder ``uri``, in the form that suits its store."""
    return (RequestLog if isinstance(open_folder(uri)[0], LocalFileSystem) else RequestJournal)(uri)

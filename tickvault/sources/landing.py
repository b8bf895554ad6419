"""The landing zone, where fetchers and feeds write files for ingestion into the warehouse."""

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, raise_error

from tickvault import schemas
from tickvault.files import Folder
from tickvault.session import configure_session

# Feeds that land as JSON Lines, mapped to their required fields. All other feeds are Parquet.
_JSON_FEEDS = {
    "payloads": ("seq", "data_source_id", "fetched_at"),
    "source_registrations": ("seq", "data_source_id", "name", "requested_at"),
}
# A line holds an entire response body as one string, so allow the JVM's maximum string length.
_READ_OPTIONS = {
    "mode": "FAILFAST",
    "timeZone": "UTC",
    "maxStringLen": 2**31 - 1,
    "recursiveFileLookup": True,
}
_WRITE_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def _get_file_format(feed: str) -> str:
    return "json" if feed in _JSON_FEEDS else "parquet"


def _escape_glob(name: str) -> str:
    """Escape glob characters so that Spark treats a file name literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", name)


def _validate_required_fields(df: DataFrame, feed: str) -> DataFrame:
    return df.withColumns(
        {
            name: coalesce(name, raise_error(f"a landed line of {feed} has no {name}"))
            for name in _JSON_FEEDS.get(feed, ())
        }
    )


class Landing:
    """A landing zone with one subfolder per feed, read with the feed's declared schema.

    A delivery is a file in that subfolder, or a folder of files with a ``_SUCCESS`` marker. It must be
    uniquely named, published atomically and immutable; a ``_`` or ``.`` prefix marks an in-progress write.

    A provider's response body is untrusted and is quarantined if invalid. Its JSON envelope is written
    by the fetcher, so a malformed one indicates a corrupt file and fails the job before it commits.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure_session(spark)
        self._folder = Folder(spark, folder)

    def path(self, feed: str) -> str:
        """Return a feed's folder, creating it if needed so that a feed without files reads as empty."""
        if not self._folder.has(feed):
            self._folder.make(feed)
        return f"{self._folder.path}/{feed}"

    def has(self, feed: str) -> bool:
        """Return whether a feed's folder exists, as it does once the feed has been written to or read."""
        return self._folder.has(feed)

    def deliveries(self, feed: str) -> list[str]:
        """List the names of a feed's completed deliveries."""
        folder = Folder(self.spark, self.path(feed))
        names = [name for name in folder.names() if not name.startswith(("_", "."))]
        return [
            name
            for name in names
            if folder.is_file(name) or folder.has(f"{name}/_SUCCESS")
        ]

    def deliver(self, feed: str, df: DataFrame, name: str | None = None) -> None:
        """Publish ``df`` as one delivery, for example to replay an archive, unless ``name`` already exists."""
        staging_id = uuid.uuid4().hex
        folder = Folder(self.spark, self.path(feed))
        df.write.format(_get_file_format(feed)).options(**_WRITE_OPTIONS).save(
            f"{folder.path}/_{staging_id}"
        )
        if not folder.has(f"_{staging_id}/_SUCCESS"):
            folder.write(f"_{staging_id}/_SUCCESS", b"")
        folder.reveal(f"_{staging_id}", name or staging_id)

    def read(
        self,
        feed: str,
        schema: str | None = None,
        deliveries: Sequence[str] | None = None,
    ) -> DataFrame:
        """Read the given ``deliveries``, or the entire feed. Pass a ``schema`` if the feed has extra columns."""
        folder = self.path(feed)
        paths = (
            [folder]
            if deliveries is None
            else [f"{folder}/{_escape_glob(name)}" for name in deliveries]
        )
        return self._load(self.spark.read, feed, schema, paths)

    def stream(
        self, feed: str, schema: str | None = None, max_files: int | None = None
    ) -> DataFrame:
        """Stream files as they arrive, oldest first, with at most ``max_files`` per micro-batch."""
        reader = self.spark.readStream
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        return self._load(reader, feed, schema, self.path(feed))

    def _load(
        self, reader, feed: str, schema: str | None, paths: str | list[str]
    ) -> DataFrame:
        reader = reader.format(_get_file_format(feed)).options(**_READ_OPTIONS)
        return _validate_required_fields(
            reader.schema(schema or schemas.BY_NAME[feed]).load(paths), feed
        )

"""Single files on any file system that Spark can reach, through Hadoop's file API.

Used for the small files of saved models: manifests, schemas and zips.  Tables are read and written with Spark."""

from __future__ import annotations

from pyspark.errors.exceptions.captured import CapturedException
from pyspark.sql import SparkSession
from py4j.protocol import Py4JJavaError


class FileError(RuntimeError):
    pass


class Files:
    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _at(self, path: str):
        """(file system, path) of a location; a path without a scheme is on the cluster's default file system."""
        at = self._jvm.org.apache.hadoop.fs.Path(path)
        try:
            return at.getFileSystem(self._conf), at
        except (Py4JJavaError, CapturedException) as failed:
            raise FileError(f"no file system for {path}") from failed

    def exists(self, path: str) -> bool:
        fs, at = self._at(path)
        return fs.exists(at)

    def read(self, path: str) -> bytes:
        fs, at = self._at(path)
        if not fs.exists(at):
            raise FileError(f"no file at {path}")
        source = fs.open(at)
        try:
            return bytes(self._jvm.org.apache.commons.io.IOUtils.toByteArray(source))
        finally:
            source.close()

    def write(self, path: str, data: bytes) -> None:
        """A new file; one that exists is an error."""
        fs, at = self._at(path)
        target = fs.create(at, False)
        try:
            target.write(data)
        finally:
            target.close()

    def move(self, old: str, new: str) -> None:
        fs, at = self._at(old)
        to = self._at(new)[1]
        fs.mkdirs(to.getParent())
        if not fs.rename(at, to):
            raise FileError(f"could not move {old} to {new}")

    def names(self, folder: str) -> list[str]:
        """Files under ``folder``, relative to it; checksum files that Hadoop keeps for itself are left out."""
        fs, at = self._at(folder)
        root, found = fs.makeQualified(at).toUri().getPath().rstrip("/") + "/", []
        files = fs.listFiles(at, True)
        while files.hasNext():
            found.append(files.next().getPath().toUri().getPath()[len(root):])
        return sorted(found)

    def zip(self, folder: str, target: str) -> None:
        """The files of ``folder`` as one zip.  Bytes are copied from stream to stream, never held whole."""
        fs, at = self._at(target)
        out = self._jvm.java.util.zip.ZipOutputStream(fs.create(at, False))
        try:
            for name in self.names(folder):
                out.putNextEntry(self._jvm.java.util.zip.ZipEntry(name))
                source_fs, source_at = self._at(f"{folder}/{name}")
                source = source_fs.open(source_at)
                self._jvm.org.apache.hadoop.io.IOUtils.copyBytes(source, out, self._conf, False)
                source.close()
                out.closeEntry()
        finally:
            out.close()

    def unzip(self, source: str, folder: str) -> None:
        """The files of a zip under ``folder``.  Names that lead out of it are refused."""
        fs, at = self._at(source)
        if not fs.exists(at):
            raise FileError(f"no file at {source}")
        entries = self._jvm.java.util.zip.ZipInputStream(fs.open(at))
        try:
            while (entry := entries.getNextEntry()) is not None:
                name = entry.getName()
                if name.startswith("/") or ".." in name.split("/"):
                    raise FileError(f"{source} holds the unsafe name {name}")
                if entry.isDirectory():
                    continue
                target_fs, target_at = self._at(f"{folder}/{name}")
                target = target_fs.create(target_at, False)
                self._jvm.org.apache.hadoop.io.IOUtils.copyBytes(entries, target, self._conf, False)
                target.close()
        finally:
            entries.close()

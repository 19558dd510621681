"""Read and write 7z archives with Apache Commons Compress, which ships with Spark and is independent of our reader."""

from tempfile import NamedTemporaryFile

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException


def write_archive(spark, members, method="LZMA2"):
    """Build a 7z archive from (path, content) pairs and return its bytes. None as content creates a directory."""
    sevenz = spark._jvm.org.apache.commons.compress.archivers.sevenz
    with NamedTemporaryFile(suffix=".7z") as file:
        archive = sevenz.SevenZOutputFile(spark._jvm.java.io.File(file.name))
        archive.setContentCompression(sevenz.SevenZMethod.valueOf(method))
        for path, content in members:
            entry = sevenz.SevenZArchiveEntry()
            entry.setName(path)
            entry.setDirectory(content is None)
            archive.putArchiveEntry(entry)
            if content:
                archive.write(content)
            archive.closeArchiveEntry()
        archive.close()
        return file.read()


def read_archive(spark, content):
    """Return a (path, content) pair for each file in an archive, or None if the archive is unreadable."""
    compress = spark._jvm.org.apache.commons.compress
    members = []
    try:
        archive = compress.archivers.sevenz.SevenZFile(
            compress.utils.SeekableInMemoryByteChannel(content or b"")
        )
        while (entry := archive.getNextEntry()) is not None:
            if not entry.isDirectory():
                members.append(
                    (
                        entry.getName(),
                        bytes(archive.getInputStream(entry).readAllBytes()),
                    )
                )
    except (Py4JJavaError, PySparkException):
        return None
    return members

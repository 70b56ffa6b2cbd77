"""Readers for table exports, landed files, Excel workbooks and relational databases."""

from tillhouse.sources.exports import (
    FolderSource,
    FrameSource,
    Source,
    SourceLike,
    open_source,
)

__all__ = ["FolderSource", "FrameSource", "Source", "SourceLike", "open_source"]

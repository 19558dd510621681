"""List delivered files on any file system, including hidden and empty files.

Directory trees are traversed breadth-first. The folders of each level are distributed across tasks as a
DataFrame, regardless of how few deliveries they belong to, and the results also stay in DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from sparedock.functions.sql import matches
from sparedock.operators.joins import union_all
from sparedock.runtime.file_access import list_folder
from sparedock.runtime.files import Folder
from sparedock.runtime.scratch import materialize_with_metrics, scratch_path
from sparedock.runtime.sizing import core_count, table_from_rows

# A level with more than this many folders per core is listed with more tasks than cores.
FOLDERS_PER_TASK = 256


def get_folder_name(folder: str) -> str:
    return folder.rstrip("/").rpartition("/")[2]


def list_files(
    spark: SparkSession,
    folders: Sequence[str],
    name_pattern: str,
    *,
    recursive: bool,
    path: str | None = None,
) -> DataFrame:
    """Return a snapshot of the files whose names match ``name_pattern``, materialized under ``path``.

    The columns are ``delivery`` (the root folder's name), ``file_path`` (relative to that folder), the full
    ``path``, ``size`` and the ``modified`` time.
    """
    roots = [Folder(spark, folder) for folder in folders]
    if missing_paths := [root.path for root in roots if not root.exists()]:
        raise FileNotFoundError(f"There is no folder {missing_paths[0]}.")
    root_rows = [
        (get_folder_name(uri), f"{uri.rstrip('/')}/", "")
        for uri in (root.qualified() for root in roots)
    ]
    if len({delivery for delivery, _, _ in root_rows}) < len(root_rows):
        raise ValueError("Folders that are loaded together need different names.")

    frontier_df = table_from_rows(
        spark, root_rows, "delivery string, root string, below string"
    )
    folder_count = len(root_rows)
    entries_col = inline(list_folder(spark, "root || below"))
    path = path or scratch_path(spark, "listing")
    level_dfs = []
    while folder_count or not level_dfs:
        num_tasks = max(
            1,
            min(folder_count, core_count(frontier_df)),
            folder_count // FOLDERS_PER_TASK,
        )
        entries_df = frontier_df.repartition(num_tasks).select("*", entries_col)
        matched_df = entries_df.where(
            f"IF(is_folder, {recursive}, {matches('name', f'(?s){name_pattern}')})"
        )
        level_df, metrics = materialize_with_metrics(
            matched_df,
            "count_if(is_folder) AS folders",
            path=f"{path}/level-{len(level_dfs)}",
        )
        frontier_df = level_df.where("is_folder").selectExpr(
            "delivery", "root", "below || name || '/' AS below"
        )
        folder_count = metrics.get("folders", 0)
        level_dfs.append(level_df.where("NOT is_folder"))
    files_df = union_all(level_dfs).selectExpr("*", "below || name AS file_path")
    return files_df.selectExpr(
        "delivery", "file_path", "root || file_path AS path", "size", "modified"
    )

"""Readers, writers and database loads. Paths and URLs are always arguments."""
from agrilake.sources.landing import land_raw
from agrilake.sources.storage import input_key, work_dir, work_root
from agrilake.sources.tables import read_crop_raw, read_sales_raw, read_zone_map, table_path

__all__ = [
    "input_key",
    "land_raw",
    "read_crop_raw",
    "read_sales_raw",
    "read_zone_map",
    "table_path",
    "work_dir",
    "work_root",
]

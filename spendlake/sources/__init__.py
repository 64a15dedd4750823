"""Readers for the engine's tables and uploaded files."""

from spendlake.sources.tables import Tables, read_table
from spendlake.sources.files import image_files, is_image_path, receipt_files, template_files

__all__ = ["Tables", "read_table", "image_files", "is_image_path", "receipt_files", "template_files"]

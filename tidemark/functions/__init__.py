"""Column expressions shared by the jobs: commit numbers, text widths, report cells."""

from tidemark.functions.text import code_points, fixed_cell
from tidemark.functions.time import FROM_START, commit_of, epoch_micros, floor_div

__all__ = ["FROM_START", "code_points", "commit_of", "epoch_micros", "fixed_cell", "floor_div"]

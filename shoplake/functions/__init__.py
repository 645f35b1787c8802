"""Column expressions shared by the plans; all are Spark built-ins."""

from shoplake.functions.columns import *

"""Runnable jobs of the lake.  Each takes a session and the folder of input tables.

Jobs that write (landing, trusted and refined builds, the catalog) replace their
own output in the lake folder of their input (see :func:`cinelake.session.lake_for`)
and return the written table read back; the others return lazy DataFrames.
"""

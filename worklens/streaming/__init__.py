"""Streaming jobs that incrementally update results as Parquet files arrive in a folder.

Adverts can arrive more than a year late and must still be counted, so no job uses a watermark.
Each job stores its checkpoint in its output folder, and can be stopped and restarted at any time
without losing or duplicating rows.
"""

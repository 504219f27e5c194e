"""Structured Streaming jobs that incrementally update tables as files arrive.

Each job takes ``(spark, data_dir, out_dir)``, processes all available files, and returns the table
it maintains. Rerunning with the same ``out_dir`` resumes from where the previous run stopped.
"""

"""The jobs, by domain.

A job takes a session and the folder of the input tables, and returns its result as a DataFrame.
A job that also writes files takes `output_dir`, and puts them in a subfolder with its own name.
"""

"""Operators and a pipeline that prepare document tables for training language models.

Every operator takes and returns DataFrames, works on whole texts of any
number of documents, and reads only the columns it names, so tables may
carry any others. Vocabulary files are read once where the job is started
and sent to the tasks, so the machines that run them need no copy.
"""

"""Ready-made queries. Each takes a session and an input folder and returns a DataFrame.

A plan that runs a job or a stream gives it a new warehouse in the cluster's shared folder and
returns what it stored there. To keep tables from run to run, use the command line or call
``squallmark.jobs`` and ``squallmark.streaming`` with a warehouse of your own.

The ``sql`` folder states most plans a second time in plain SQL; the tests compare the two.
"""

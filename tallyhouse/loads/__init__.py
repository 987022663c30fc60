"""Jobs that write warehouse tables.

Each job reads from ``source``, writes its tables under ``target`` and returns the data read back.
Rejected rows go to ``quarantine/<table>`` with their ``reasons``. Every job is safe to rerun after
an interruption. Without a ``target``, a job does a trial run into the cluster's shared folder.
"""

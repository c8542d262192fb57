"""patchpulse: code-review and CI analytics as Spark DataFrame jobs.

Landed Gerrit and GitHub review history is read into current change
snapshots, review comments are reduced to CI runs, job times, promotions and
retrigger requests, and those become thirteen time-stamped measures reported
by project, team and hour or day.
"""

__version__ = "0.1.0"

"""Complete jobs and reports.

Each public function takes ``(spark, root)``, where ``root`` is a folder of
input tables (see ``viewpulse.sources.tables``), and returns a DataFrame.
Jobs that write put their output under the session's work root
(``viewpulse.session.work_root``) and return what they read back.
"""

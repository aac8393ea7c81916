"""Load jobs and reports. Every public function takes ``(spark, landed)`` first, where ``landed`` is
the folder holding the landed tables, and returns a DataFrame."""

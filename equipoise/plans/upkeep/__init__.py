"""Maintenance jobs for a stored index, and the SQL that defines their results."""

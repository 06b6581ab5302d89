"""Reports over the stored tables: rooms, patients, diagnoses and treatments, staff."""

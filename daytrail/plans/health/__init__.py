"""Landing, silver tables and reports for health readings and workouts exported from phones as CSV."""

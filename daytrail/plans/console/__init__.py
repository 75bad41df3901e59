"""Game console data: daily snapshots of play totals and profiles, and progress between snapshots."""

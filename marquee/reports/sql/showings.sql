-- The snapshots of stored movies in tracked countries.
-- uses: tracked_snapshots
SELECT tracked_snapshots.*, title FROM tracked_snapshots JOIN movie USING (movie_id)

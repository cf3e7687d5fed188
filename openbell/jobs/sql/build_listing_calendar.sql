-- uses: stream_calendar_ingest
SELECT * EXCLUDE (page_id, row_no) FROM stream_calendar_ingest

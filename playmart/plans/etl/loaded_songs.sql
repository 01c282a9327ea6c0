SELECT * EXCLUDE (file_path, line_no, delivered_at) FROM delivered_songs

FROM conform_rows

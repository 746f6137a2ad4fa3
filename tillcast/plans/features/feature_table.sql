-- uses: windowed_panel
SELECT * FROM windowed_panel WHERE COLUMNS(*) IS NOT NULL

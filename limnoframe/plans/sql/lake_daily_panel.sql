SELECT * FROM panel

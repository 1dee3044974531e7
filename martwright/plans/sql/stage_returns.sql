SELECT * FROM returns_clean

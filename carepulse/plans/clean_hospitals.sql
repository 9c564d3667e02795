SELECT * FROM hospitals

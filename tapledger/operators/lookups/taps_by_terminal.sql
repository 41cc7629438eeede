SELECT DISTINCT * FROM tap WHERE term_id = 'VELDRO-0001'

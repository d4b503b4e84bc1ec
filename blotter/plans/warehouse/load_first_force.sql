-- The city wins every shared id and numbers its labels first, so its rows are the same with or without the other force.
-- uses: append_second_force
SELECT * FROM append_second_force WHERE force_name = 'city'

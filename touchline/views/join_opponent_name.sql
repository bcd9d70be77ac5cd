SELECT * FROM named_sides

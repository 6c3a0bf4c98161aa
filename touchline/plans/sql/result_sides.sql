-- uses: validated_sides
FROM validated_sides WHERE status = 'FINISHED'

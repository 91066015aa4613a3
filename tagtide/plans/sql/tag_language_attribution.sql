SELECT tag_name, parent_tag, root_tag, hops, langage FROM traced_tags

"""Given names by which people are recognized in texts, by script and gender.

Names that are also everyday words at the start of a sentence (Will, May, April, June,
August, Art) are left out. A name of both genders stands once.
"""

from __future__ import annotations

KNOWN_NAMES = {
    "latin_f": """
        Abigail Ada Adela Adele Adelaide Adriana Agatha Agnes Agnieszka Aicha Aida Aileen Aisha Alejandra Alessandra Alessia Alexa
        Alexandra Alexis Alice Alicia Alina Aline Alison Allison Alma Amalia Amanda Amber Amelia Amelie Amélie Amina Amy Ana Anaïs
        Anastasia Andrea Angela Angelica Angelika Angelina Angie Anita Anja Anke Ann Anna Annabelle Anne Annegret Anneliese Annette
        Annick Annie Annika Antje Antoinette Antonia Anya Ariana Arlene Ashley Astrid Aubrey Audrey Aurelia Aurélie Aurora Ava Ayesha
        Barbara Beata Beate Beatrice Beatriz Becky Belinda Bernadette Bernice Bertha Bessie Beth Bethany Betty Beverly Bianca Birgit
        Birgitte Blanca Bonnie Brandi Brenda Brianna Bridget Brigitte Britta Brittany Brooke Camila Camilla Camille Candace Carina
        Carla Carlotta Carmen Carol Carole Caroline Carolina Carolyn Carrie Cassandra Catalina Catarina Caterina Catherine Cathy
        Cécile Cecilia Celeste Celia Céline Chantal Charlene Charlotte Chelsea Cheryl Chiara Chloe Chloé Christa Christiane Christina
        Christine Cindy Claire Clara Clarissa Claudia Claudine Clémence Colette Colleen Connie Constance Consuelo Cora Corinna Corinne
        Cornelia Courtney Cristina Crystal Cynthia Dagmar Daisy Dana Daniela Danielle Daphne Darlene Dawn Deborah Debra Debbie Deirdre
        Delia Denise Diana Diane Dolores Dominique Donna Dora Doreen Doris Dorothea Dorothée Dorothy Edith Edna Eileen Elaine Eleanor
        Elena Eleonora Elfriede Elisa Elisabeth Élisabeth Elise Élise Eliza Elizabeth Elke Ella Ellen Ellie Elodie Élodie Eloise Elsa
        Elsie Elvira Emilia Emilie Émilie Emily Emma Erica Erika Erin Esmeralda Esperanza Estelle Esther Ethel Eugenia Eva Eve Evelyn
        Ewa Fabienne Fatima Fatma Federica Felicia Felicity Fernanda Fiona Flora Florence Frances Francesca Francisca Françoise Franziska
        Frederica Frieda Gabriela Gabriele Gabriella Gabrielle Gail Gemma Geneviève Georgina Geraldine Gerda Gertrud Gertrude Ghislaine
        Gillian Gina Giorgia Giovanna Gisela Giulia Gladys Gloria Grace Greta Gretchen Gudrun Guadalupe Gwen Gwendolyn Hana Hanna Hannah
        Hannelore Harriet Hazel Heather Heidi Heike Helen Helena Helene Hélène Helga Henrietta Hilda Hilary Hildegard Hillary Holly Ida
        Ilona Ilse Imani Ines Inès Inge Ingeborg Ingrid Irena Irene Irina Iris Irma Irmgard Isabel Isabella Isabelle Ivana Ivonne Ivy
        Jacqueline Jana Jane Janet Janice Janine Jasmin Jasmine Jean Jeanette Jeanne Jelena Jenna Jennifer Jenny Jessica Jill Joan Joana
        Joanna Joanne Jocelyn Johanna Josefa Josefina Josephine Joséphine Joy Joyce Juana Juanita Judith Judy Julia Juliana Julianna Julie
        Juliet Juliette Justine Jutta Kaitlyn Karen Karin Karina Karla Karolina Katarina Katarzyna Kate Katharina Katherine Kathleen
        Kathryn Kathy Katia Katie Katja Katrin Kayla Kelly Kelsey Kerstin Khadija Kimberly Kirsten Kristen Kristin Kristina Lara Larissa
        Latoya Laura Laure Lauren Laurence Laurie Layla Lea Léa Leah Leila Lena Leonie Leonor Leslie Leticia Lidia Liliana Lillian Lily
        Lina Linda Lindsay Lindsey Lisa Liselotte Liz Loretta Lori Lorraine Louise Lourdes Lucia Lucía Luciana Lucie Lucille Lucy Ludmila
        Luisa Luise Luz Lydia Lynn Mabel Madeleine Madeline Madison Magdalena Maggie Magali Maja Malgorzata Małgorzata Mandy Manon Manuela
        Marcella Marcia Margaret Margarita Margot Marguerite Maria María Mariam Mariana Marianne Marie Mariella Marietta Marilyn Marina
        Marion Marisa Marisol Marjorie Marlene Marta Martha Martina Martine Mary Maryam Mathilde Matilda Maud Maureen Maxine Megan Meghan
        Mei Melanie Mélanie Melinda Melissa Mercedes Meredith Mia Michaela Michele Michelle Mila Mildred Mina Mira Miranda Miriam Molly
        Monica Mónica Monika Monique Muriel Myriam Nadia Nadine Nadja Nancy Naomi Natalia Natalie Natasha Nathalie Nelly Nicola Nicole
        Nina Noemi Noémie Nora Norma Octavia Odette Odile Olga Olivia Olympia Oksana Paola Pamela Patricia Patrizia Paula Paulina Pauline
        Peggy Penelope Penny Petra Philippa Phoebe Phyllis Pilar Polly Priscilla Priya Rachel Ramona Raquel Rebecca Regina Régine Renata
        Renate Renée Rhonda Rita Roberta Robin Rocío Romy Rosa Rosalie Rosalind Rosario Rosemarie Rosemary Rosie Roswitha Roxanne Ruth Sabine
        Sabrina Sally Samantha Samira Sandra Sandrine Sara Sarah Saskia Selma Serena Shannon Sharon Sheila Shirley Sibylle Sigrid Silke
        Silvia Simone Sofia Sofía Solange Sonia Sonja Sophia Sophie Stacey Stacy Stefanie Stella Stephanie Stéphanie Sue Susan Susana
        Susanna Susanne Suzanne Svenja Svetlana Svetlana Sylvia Sylvie Tamara Tammy Tania Tanja Tanya Tara Tatiana Tatjana Teresa Theresa
        Thérèse Tiffany Tina Tracey Tracy Trudy Ulrike Uma Ursula Ute Valentina Valeria Valerie Valérie Vanessa Vera Verena Veronica
        Verónica Veronika Véronique Vicky Victoria Viktoria Viola Violet Virginia Virginie Vivian Viviane Waltraud Wanda Wendy Wilhelmina
        Wilma Ximena Yasmin Yasmine Yolanda Yuki Yvette Yvonne Zainab Zara Zeynep Zoe Zoé Zofia""".split(),
    "latin_m": """
        Aaron Abdul Abdullah Abraham Achim Achmed Adam Adolfo Adrian Adrián Adrien Ahmad Ahmed Aidan Alain Alan Albert Alberto Aldo
        Alejandro Aleksander Alessandro Alessio Alex Alexander Alexandre Alexei Alexey Alfonso Alfred Alfredo Ali Allan Allen Alois Álvaro
        Alvin Amadou Amir Amit Anatole Anders André Andre Andreas Andrei Andrés Andres Andrew Andrey Andrzej Andy Ángel Angelo Anthony
        Antoine Anton Antonio António Archie Armand Armando Arnaud Arne Arnold Arthur Arturo Ashok Augustin Aurélien Axel Baptiste Barry
        Bart Bartholomew Basil Bastian Bastien Ben Benedict Benedikt Benjamin Benoît Bernard Bernardo Bernd Bernhard Bert Bill Billy Björn
        Bob Bobby Bogdan Boris Brad Bradley Brandon Brendan Brent Brett Brian Bruce Bruno Bryan Byron Caleb Calvin Cameron Carl Carlo
        Carlos Carsten Casper Cecil Cédric César Chad Charles Charlie Chester Chris Christian Christof Christoph Christophe Christopher
        Claude Claudio Claus Clayton Clément Clifford Clint Clinton Clive Clyde Colin Connor Conrad Corey Craig Cristian Curtis Cyril
        Damian Damien Damon Dan Daniel Daniele Danny Darren Darryl Dave David Davide Dean Dennis Denis Derek Dermot Desmond Detlef Didier
        Diego Dieter Dietmar Dietrich Dirk Dmitri Dmitry Dominic Dominik Donald Douglas Duncan Dustin Dwayne Dwight Dylan Earl Eckhard Ed
        Eddie Edgar Edmund Eduardo Édouard Edouard Edward Edwin Egon Eli Elias Elijah Elliot Elmar Elmer Emanuel Emiliano Emilio Emil
        Emmanuel Enrico Enrique Enzo Eric Éric Erich Erik Ernest Ernesto Ernst Erwin Esteban Ethan Étienne Etienne Eugen Eugene Eugène
        Evan Evgeny Ezra Fabian Fabien Fabio Fabrice Federico Felipe Felix Félix Ferdinand Fernando Filip Filippo Floyd Florian Francesco
        Francis Francisco Franck François Frank Franklin Franz Fred Freddie Frédéric Frederic Frederick Fredrik Friedhelm Friedrich Fritz
        Gabriel Gareth Gary Gaston Gavin Geoffrey Georg George Georges Gerald Gérard Gerard Gerardo Gerd Gerhard Gernot Gianluca Gilbert
        Gilles Giorgio Giovanni Giuseppe Glen Glenn Gordon Graham Greg Gregor Gregory Grégory Grigory Guido Guillaume Guillermo Günter
        Günther Gustav Gustavo Guy Hamid Hans Harald Harold Harry Hartmut Harvey Hassan Hector Héctor Heiko Heiner Heinrich Heinz Helmut
        Hendrik Henning Henri Henrik Henry Herbert Hermann Hervé Hiroshi Holger Horst Howard Hubert Hugh Hugo Humberto Ian Ibrahim Ignacio
        Igor Ilya Immanuel Ingo Isaac Isaiah Ismail Ivan Iván Jack Jackson Jacob Jacques Jaime Jake Jakob Jamal James Jamie Jan Jared Jason
        Javier Jay Jeff Jeffrey Jens Jeremiah Jeremy Jérémy Jérôme Jerome Jerry Jesse Jesús Jim Jimmy Joachim João Joaquín Jochen Joe Joel
        Joël Johan Johann Johannes John Johnny Jon Jonas Jonathan Jörg Jorge Jose José Josef Joseph Josh Joshua Józef Juan Jules Julian
        Julien Julio Julius Jürgen Justin Kai Karl Karsten Keith Ken Kenji Kenneth Kent Kevin Khalid Kirk Klaus Knut Konrad Konstantin Kurt
        Kyle Lance Larry Lars Laurent Lawrence Lee Leo Léo Leon Léon Leonard Leonardo Leonid Leopold Leroy Levi Lewis Liam Lionel Lloyd Loïc
        Lorenzo Lothar Lou Louis Luc Luca Lucas Lucien Ludovic Ludwig Luigi Luis Luís Luiz Lukas Luke Luther Lutz Maciej Magnus Mahmoud
        Malcolm Manfred Manuel Marc Marcel Marcelo Marco Marcin Marcos Marcus Mario Mark Marko Markus Marshall Martin Marvin Mason Mateo
        Mathias Mathieu Mats Matteo Matthew Matthias Matthieu Maurice Mauricio Max Maxime Maximilian Maxwell Mehdi Mehmet Melvin Michael
        Michał Michel Mickaël Miguel Mike Mikhail Milan Milton Mitchell Mohamed Mohammad Mohammed Mohamad Morgan Moritz Moses Muhammad
        Murray Mustafa Nathan Nathaniel Neil Nelson Niall Nicholas Nick Nicolas Nicolás Niels Nigel Nikita Nikolai Nikolaus Nils Noah Noel
        Noël Norbert Norman Olaf Oleg Oliver Olivier Omar Orlando Oscar Óscar Oskar Oswald Otto Owen Pablo Paolo Pascal Patrice Patrick Paul
        Paulo Pavel Pedro Percy Peter Petr Phil Philip Philipp Philippe Phillip Pierre Pietro Piotr Quentin Rafael Raúl Raul Rainer Rajesh
        Ralf Ralph Ramón Ramon Randall Randolph Randy Raphaël Raphael Rashid Ravi Ray Raymond Reginald Reinhard Reinhold Rémi Rémy Renaud
        René Rene Reuben Ricardo Riccardo Richard Rick Ricky Robert Roberto Rod Roderick Rodney Rodrigo Roger Roland Rolf Roman Romain Ron
        Ronald Ronnie Rory Ross Roy Ruben Rubén Rudolf Rudolph Rudy Rüdiger Rupert Russell Ryan Salvador Salvatore Sam Samir Samuel Sandro
        Sanjay Santiago Scott Sean Sebastian Sebastián Sébastien Serge Sergei Sergey Sergio Seth Shane Shaun Shawn Sidney Siegfried Simon
        Söhnke Solomon Sören Stanislav Stanley Stefan Stefano Steffen Stéphane Stephan Stephen Steve Steven Stewart Stuart Sven Sylvain
        Tariq Ted Terence Terrence Terry Theo Théo Theodor Theodore Thibault Thierry Thomas Thorsten Till Tim Timo Timothy Tobias Toby Todd
        Tom Tomás Tomasz Tommy Tony Torsten Travis Trevor Tristan Troy Tyler Udo Ulrich Umberto Urs Uwe Valentin Vernon Vicente Victor
        Víctor Vijay Viktor Vincent Vincenzo Vitaly Vladimir Volker Wade Wallace Walter Walther Warren Wayne Werner Wesley Wilbur Wilfried
        Wilhelm Willem William Willi Willie Willy Winston Wojciech Wolfgang Xavier Yann Yannick Yasser Yuri Yusuf Yves Zachary Zane""".split(),
    "cyrillic_f": """
        Агата Аделина Алевтина Александра Алёна Алена Алина Алиса Алла Альбина Анастасия Ангелина Анжела Анна Антонина Анфиса Анюта
        Арина Ася Валентина Валерия Варвара Василиса Вера Вероника Виктория Виолетта Галина Дарина Дарья Диана Дина Ева Евгения Евдокия
        Екатерина Елена Елизавета Жанна Зинаида Злата Зоя Инга Инна Ирина Карина Катерина Катя Кира Клавдия Кристина Ксения Лариса Лена
        Лидия Лилия Любовь Людмила Маргарита Марина Мария Марта Марфа Маша Милана Мила Надежда Настя Наталия Наталья Наташа Нелли Ника
        Нина Оксана Олеся Ольга Оля Пелагея Полина Прасковья Раиса Регина Римма Роза Светлана Снежана Софья София Таисия Тамара Таня
        Татьяна Ульяна Фаина Эвелина Элла Эльвира Эмма Юлия Яна Ярослава""".split(),
    "cyrillic_m": """
        Адам Аким Александр Алексей Алёша Альберт Анатолий Андрей Антон Аркадий Арсений Артём Артем Артур Афанасий Богдан Борис Вадим
        Валентин Валерий Василий Вениамин Виктор Виталий Влад Владимир Владислав Всеволод Вячеслав Гавриил Геннадий Георгий Герман Глеб
        Григорий Давид Даниил Данила Демид Денис Дмитрий Евгений Егор Ефим Захар Иван Игнат Игорь Илья Иннокентий Иосиф Кирилл Клим
        Константин Кузьма Лев Леонид Леонтий Лука Макар Максим Марат Марк Матвей Мирон Михаил Назар Никита Никифор Николай Олег Остап
        Павел Пётр Петр Платон Прохор Радик Рамиль Ренат Ринат Роберт Родион Роман Ростислав Руслан Рустам Савелий Саша Святослав Семён
        Семен Сергей Станислав Степан Тарас Тимофей Тимур Тихон Фёдор Федор Филипп Харитон Эдуард Эльдар Эмиль Юлиан Юрий Яков Ян
        Ярослав""".split(),
}
